WITH bronze AS (FROM schedule_snapshots)
SELECT id, source, class_key, class_id FROM (${identified})
