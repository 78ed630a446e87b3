-- The items of the saved captures, with week grids unnested.
WITH found AS (
    SELECT *, source LIKE 'grid-%' AND file_size = 1 AND NOT json_exists(element, 'details') AS is_grid
    FROM (${file_items})
), days AS (
    SELECT file_path, source, scraped_at, unnest(json_keys(element)) AS week_day,
        unnest(element -> '$.*') AS grid_day, generate_subscripts(json_keys(element), 1) AS day_no
    FROM found WHERE is_grid
), classes AS (
    SELECT *, unnest(grid_day -> '$.classes[*]') AS element,
        generate_subscripts(grid_day -> '$.classes[*]', 1) AS class_no
    FROM days
)
SELECT file_path, source, scraped_at, pos, element::VARCHAR AS raw FROM found WHERE NOT is_grid
UNION ALL
SELECT file_path, source, scraped_at,
    (row_number() OVER (PARTITION BY file_path ORDER BY day_no, class_no) - 1)::INTEGER,
    json_merge_patch(
        element, json_object('week_day', week_day, 'date', coalesce(grid_day ->> 'date', ''))
    )::VARCHAR
FROM classes WHERE json_type(element) = 'OBJECT'
