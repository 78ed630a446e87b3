WITH kept AS (
    FROM (${latest_snapshot_per_class})
    QUALIFY source NOT LIKE 'modal-%' OR title IS NOT NULL
        OR count(*) OVER (PARTITION BY source, class_date, slot) = 1
), per_day AS (
    SELECT source, class_date, (isodow(class_date) - 1)::INTEGER AS weekday,
        sum(
            coalesce(TRY_CAST(regexp_extract(split_part(occupancy, '/', 1), ${integer}, 1) AS INTEGER), 0)
            * (CASE ${family} WHEN 'list' THEN 25 WHEN 'card' THEN 19 ELSE 22 END)::BIGINT
        )::BIGINT AS revenue
    FROM kept
    WHERE class_date IS NOT NULL
    GROUP BY source, class_date
)
SELECT *, (sum(revenue) OVER (PARTITION BY source ORDER BY class_date))::BIGINT AS cumulative_revenue,
    (sum(revenue) OVER (PARTITION BY source))::BIGINT AS total_revenue
FROM per_day
