class_id, source, ${payload},
${as_of} AS first_seen_at, ${as_of} AS last_updated_at, scraped_at AS last_scraped_at,
false AS is_cancelled, coalesce(start_ts < ${as_of}, false) AS is_past,
run_id AS source_run_id, id AS source_snapshot_id, raw AS raw_data
