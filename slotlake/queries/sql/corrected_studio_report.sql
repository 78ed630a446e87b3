WITH stored_classes AS (FROM silver_classes),
stored_snapshots AS (FROM schedule_snapshots),
meanings AS MATERIALIZED (
    SELECT source, coalesce(count_means = 'free', false) AS counts_free
    FROM (SELECT source FROM stored_classes UNION SELECT source FROM stored_snapshots)
    LEFT JOIN (${count_direction}) USING (source)
), on_booked_places AS (
    WITH flipped AS (SELECT source FROM meanings WHERE counts_free),
    ${converted}
    SELECT source, avg_fill_rate, fully_booked_pct, revenue, flat_revenue
    FROM meanings
    LEFT JOIN (${dashboard_report}) USING (source)
    LEFT JOIN (SELECT source, sum(revenue) AS revenue FROM (${daily_revenue}) GROUP BY 1) USING (source)
    LEFT JOIN (
        SELECT source, sum(revenue) AS flat_revenue FROM (${flat_price_revenue}) GROUP BY 1
    ) USING (source)
), on_free_places AS (
    WITH flipped AS (SELECT source FROM meanings WHERE NOT counts_free),
    ${converted}
    SELECT source, fully_booked, count(readable_key) AS filled_classes, avg(days_in_advance) AS mean_days
    FROM meanings
    LEFT JOIN (${availability_summary}) USING (source)
    LEFT JOIN (${booking_lead_times}) USING (source)
    GROUP BY 1, 2
)
SELECT source, counts_free, coalesce(avg_fill_rate, 0) AS avg_fill_rate,
    coalesce(fully_booked_pct, 0) AS fully_booked_pct, coalesce(revenue, 0)::BIGINT AS revenue,
    coalesce(flat_revenue, 0)::BIGINT AS flat_revenue, coalesce(fully_booked, 0) AS upcoming_full,
    filled_classes, mean_days
FROM meanings JOIN on_booked_places USING (source) JOIN on_free_places USING (source)
WHERE source NOT ILIKE '%test%'
