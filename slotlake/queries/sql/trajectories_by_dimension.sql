WITH labelled AS (
    SELECT *, unnest(['instructor', 'slot', 'date']) AS dimension,
        unnest([instructor, slot, start_day::VARCHAR]) AS dimension_value
    FROM (${series_steps})
), counted AS (
    SELECT *, count(*) OVER (PARTITION BY source, dimension, dimension_value) AS frequency FROM labelled
)
SELECT dimension, dimension_value, id, source, start_ts, end_ts, instructor, step, scraped_at,
    spots_available
FROM counted
QUALIFY dense_rank() OVER (PARTITION BY source, dimension ORDER BY frequency DESC, dimension_value) <= 6
    AND observations >= 2 AND step > -10
