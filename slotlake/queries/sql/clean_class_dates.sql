SELECT id, source, date_text, class_date FROM (${observations})
