WITH missed AS MATERIALIZED (${missed_snapshots}),
bronze AS (FROM schedule_snapshots WHERE id IN (SELECT snapshot_id FROM missed))
SELECT n.* REPLACE (
    coalesce(s.source, n.source) AS source,
    coalesce(s.first_seen_at, n.first_seen_at) AS first_seen_at,
    if(gap = 'stale', s.is_cancelled, false) AS is_cancelled
), if(gap = 'stale', 'updated', 'inserted') AS action
FROM (${newest_classes}) n JOIN missed USING (class_id) LEFT JOIN silver_classes s USING (class_id)
WHERE gap <> 'frozen'
UNION ALL
SELECT s.*, coalesce(gap, 'unchanged')
FROM silver_classes s LEFT JOIN missed USING (class_id)
WHERE coalesce(gap, 'frozen') = 'frozen'
