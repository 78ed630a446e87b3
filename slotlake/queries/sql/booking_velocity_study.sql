WITH leads AS (${booking_lead_times}),
hours AS (
    SELECT source, TRY_CAST(regexp_extract(slot, '[0-9][0-9]?') AS INTEGER) AS popular_hour
    FROM leads
    WHERE popular_hour IS NOT NULL
    GROUP BY 1, 2
    QUALIFY row_number() OVER (PARTITION BY source ORDER BY count(*) DESC, popular_hour) = 1
)
SELECT source, count(days_in_advance) AS classes, avg(days_in_advance) AS mean_days,
    stddev_samp(days_in_advance) AS stddev_days, min(days_in_advance) AS min_days,
    max(days_in_advance) AS max_days, popular_hour
FROM (SELECT DISTINCT source FROM schedule_snapshots WHERE ${family} IN ('list', 'card', 'modal'))
LEFT JOIN leads USING (source)
LEFT JOIN hours USING (source)
GROUP BY source, popular_hour
