WITH classes AS MATERIALIZED (
    SELECT *, date_trunc('week', timezone('UTC', start_ts))::DATE AS week_start,
        100 * spots_available::DOUBLE / nullif(capacity, 0) AS fill
    FROM (${refresh_silver})
    WHERE start_ts IS NOT NULL AND source NOT ILIKE '%test%'
), weeks AS (
    SELECT source, week_start, count(*) AS total_classes, coalesce(avg(fill), 0) AS avg_fill_rate,
        coalesce(100 * avg((fill >= 100)::INTEGER), 0) AS fully_booked_pct,
        100 * count(*) FILTER (is_cancelled) / count(*) AS cancelled_pct,
        sum(coalesce(spots_available, 0)::BIGINT * CASE ${family}
            WHEN 'modal' THEN 20 WHEN 'card' THEN 30 WHEN 'grid' THEN 28 ELSE 25
        END)::BIGINT AS revenue
    FROM classes
    GROUP BY source, week_start
)
SELECT *,
    revenue - (
        SELECT b.revenue FROM weeks b WHERE b.source = w.source AND b.week_start = w.week_start - 7
    ) AS revenue_change,
    (
        SELECT avg(fill) FROM classes c
        WHERE c.source = w.source AND c.week_start BETWEEN w.week_start - 21 AND w.week_start
    ) AS four_week_fill
FROM weeks w
