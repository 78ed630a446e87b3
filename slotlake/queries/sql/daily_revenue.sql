WITH per_source AS (
    SELECT timezone('UTC', start_ts)::DATE AS class_date, source,
        sum(coalesce(spots_available, 0)::BIGINT * CASE ${family}
            WHEN 'modal' THEN 20 WHEN 'card' THEN 30 WHEN 'grid' THEN 28 ELSE 25
        END)::BIGINT AS revenue
    FROM (${dashboard_classes})
    GROUP BY 1, 2
)
SELECT *, (sum(revenue) OVER (PARTITION BY class_date))::BIGINT AS day_revenue,
    (sum(revenue) OVER (ORDER BY class_date))::BIGINT AS cumulative_revenue
FROM per_source
