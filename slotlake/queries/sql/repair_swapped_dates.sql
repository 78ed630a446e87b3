SELECT id, source, date_text,
    CASE WHEN regexp_full_match(date_text, '\d{4}-\d\d-\d\d( \d\d:\d\d:\d\d)?') AND day(class_date) <= 12
        THEN strftime(class_date, '%Y-%d-%m') || date_text[11:] ELSE date_text END AS fixed_text,
    fixed_text IS DISTINCT FROM date_text AS changed
FROM (${observations})
WHERE family = 'card'
