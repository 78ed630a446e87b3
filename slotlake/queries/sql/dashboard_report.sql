WITH scoped AS (
    SELECT 'source' AS scope, source, class_id, fill, is_cancelled
    FROM (${list_sources}) LEFT JOIN (${dashboard_classes}) USING (source)
    UNION ALL
    SELECT 'all', NULL, class_id, fill, is_cancelled FROM (${dashboard_classes})
    UNION ALL
    SELECT 'all', NULL, NULL, NULL, NULL
)
SELECT scope, source, count(class_id) AS total_classes, coalesce(avg(fill), 0) AS avg_fill_rate,
    coalesce(100 * avg((fill >= 100)::INTEGER), 0) AS fully_booked_pct,
    coalesce(100 * count(*) FILTER (is_cancelled) / nullif(total_classes, 0), 0) AS cancelled_pct,
    ${band} AS band
FROM scoped
GROUP BY scope, source
