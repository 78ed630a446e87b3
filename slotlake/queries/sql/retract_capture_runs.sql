WITH retracted AS (
    SELECT run_id FROM scrape_runs WHERE timezone('UTC', started_at)::DATE = DATE '2025-06-30'
), bronze AS MATERIALIZED (
    FROM schedule_snapshots SEMI JOIN scrape_runs USING (run_id) ANTI JOIN retracted USING (run_id)
    WHERE scraped_at <= ${mark}
), others AS (
    SELECT *, coalesce(is_cancelled, false) AND EXISTS (
        FROM schedule_snapshots d SEMI JOIN retracted USING (run_id)
        WHERE d.source = s.source AND d.scraped_at > s.last_scraped_at
    ) AND NOT EXISTS (
        FROM bronze b WHERE b.source = s.source AND b.scraped_at > s.last_scraped_at
    ) AS is_restored
    FROM silver_classes s ANTI JOIN retracted ON source_run_id = run_id
)
SELECT n.* REPLACE (s.source AS source, s.first_seen_at AS first_seen_at), 'reverted' AS action
FROM (${newest_classes}) n JOIN silver_classes s USING (class_id)
WHERE s.source_run_id IN (FROM retracted)
UNION ALL
SELECT * EXCLUDE (is_restored) REPLACE (
    if(is_restored, ${as_of}, last_updated_at) AS last_updated_at,
    if(is_restored, false, is_cancelled) AS is_cancelled
), if(is_restored, 'restored', 'unchanged')
FROM others
