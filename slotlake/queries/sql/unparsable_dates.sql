WITH dated AS (
    SELECT *, count(class_date) OVER (PARTITION BY source) AS source_parsable FROM (${observations})
)
SELECT source, date_text, count(*) AS occurrences, source_parsable
FROM dated
WHERE date_text IS NOT NULL AND class_date IS NULL
GROUP BY source, date_text, source_parsable
