WITH first_full AS (
    SELECT source, readable_key, class_date, slot,
        coalesce(item ->> 'instructor', 'Unknown') AS instructor,
        TRY_CAST(regexp_extract(string_split(occupancy, ' / ')[2], ${integer}, 1) AS INTEGER) AS capacity,
        scraped_at AS first_full_at, (class_date - scraped_on)::INTEGER AS days_in_advance
    FROM (${observations}) JOIN (${readable_class_keys}) USING (id, source)
    WHERE readable_key IS NOT NULL
        AND TRY_CAST(regexp_extract(string_split(occupancy, ' / ')[1], ${integer}, 1) AS INTEGER) = 0
    QUALIFY row_number() OVER (PARTITION BY source, readable_key ORDER BY scraped_at, id) = 1
)
FROM first_full WHERE days_in_advance BETWEEN 0 AND 30
