SELECT id, source, class_name, class_date,
    TRY_CAST(regexp_extract(string_split(occupancy, ' / ')[1], ${integer}, 1) AS INTEGER) AS places,
    scraped_at
FROM (${observations})
WHERE places = TRY_CAST(regexp_extract(string_split(occupancy, ' / ')[2], ${integer}, 1) AS INTEGER)
