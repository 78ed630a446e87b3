WITH bronze AS (FROM schedule_snapshots),
seen AS (
    SELECT class_id, source, ${payload}, scraped_at, id, to_json(struct_pack(${payload})) AS state
    FROM (${repaired})
    QUALIFY row_number() OVER (PARTITION BY class_id, scraped_at ORDER BY id) = 1
), flagged AS (
    SELECT *, state IS DISTINCT FROM lag(state) OVER (PARTITION BY class_id ORDER BY scraped_at) AS is_new
    FROM seen
), numbered AS (
    SELECT *, (sum(is_new::INTEGER) OVER (PARTITION BY class_id ORDER BY scraped_at))::INTEGER AS version
    FROM flagged
)
SELECT class_id, version, source, ${payload}, min(scraped_at) AS valid_from,
    lead(min(scraped_at)) OVER (PARTITION BY class_id ORDER BY version) AS valid_to,
    max(scraped_at) AS last_seen_at, first(id ORDER BY scraped_at) AS first_snapshot_id,
    count(*) AS observations
FROM numbered
GROUP BY class_id, version, source, ${payload}
