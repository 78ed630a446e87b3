WITH counted AS (
    SELECT *, if(source LIKE 'modal-%', 100, 10) AS steps, list_transform(
        string_split(occupancy, '/'),
        lambda side: TRY_CAST(regexp_extract(side, ${integer}, 1) AS INTEGER)
    ) AS counts
    FROM (${latest_snapshot_per_class})
    WHERE class_date IS NOT NULL AND slot IS NOT NULL
), filled AS (
    SELECT *, round_even(counts[1]::DOUBLE / nullif(counts[2], 0) * steps, 0) / steps AS fill
    FROM counted WHERE len(counts) = 2
)
SELECT source, dayname(class_date) AS weekday, split_part(slot, ' - ', 1) AS start_label,
    count(*) AS classes, avg(fill) AS avg_fill
FROM filled
WHERE fill > 0
GROUP BY 1, 2, 3
