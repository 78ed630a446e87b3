WITH winners AS (
    SELECT chunk_no, origin,
        chunk_no = min(chunk_no) OVER same_class AS is_first,
        coalesce(chunk_no > min(chunk_no) FILTER (start_ts < ${as_of}) OVER same_class, false) AS is_frozen
    FROM (${chunk_winners})
    WINDOW same_class AS (PARTITION BY class_id)
), chunks AS (
    SELECT chunk_no, origin + to_hours(168 * chunk_no) AS chunk_start, count(*) AS processed,
        count(*) FILTER (is_first) AS inserted,
        count(*) FILTER (NOT is_first AND NOT is_frozen) AS updated,
        count(*) FILTER (is_frozen) AS frozen
    FROM winners
    GROUP BY 1, 2
)
SELECT chunk_no, chunk_start,
    (
        SELECT count(*) FROM schedule_snapshots SEMI JOIN scrape_runs USING (run_id)
        WHERE scraped_at >= chunk_start AND scraped_at < chunk_start + INTERVAL 168 HOUR
    ) AS snapshots,
    processed, inserted, updated, frozen
FROM chunks
