WITH bronze AS (FROM schedule_snapshots WHERE source LIKE 'grid-%')
SELECT
    source || ':' || left(sha256(array_to_string(list_transform(
        [item ->> 'date', item ->> '$.details[1]', item ->> '$.details[0]', item ->> '$.details[4]'],
        lambda v: trim(lower(coalesce(nullif(v, ''), 'unknown')), ${blanks})
    ), '|')), 32) AS stable_id,
    source, count(*) AS observations, count(DISTINCT class_id) AS default_ids,
    first(id ORDER BY scraped_at DESC, id) AS latest_snapshot_id
FROM (${identified})
GROUP BY 1, 2
