-- What the name of each saved capture says, and whether its content is valid.
WITH named AS (
    SELECT *, regexp_extract(file_path, '[^/]*$') AS file_name,
        try_strptime(regexp_extract(file_path, '_(\d{8}_\d{6})\.json$', 1), '%Y%m%d_%H%M%S') AS named_at
    FROM capture_files
    WHERE file_path LIKE '%.json'
)
SELECT file_path, file_name,
    regexp_replace(lower(split_part(file_name, '_', 1)), '^gr-', 'grid-') AS source,
    coalesce(timezone('UTC', named_at), modified_at) AS scraped_at,
    if(named_at IS NULL, 'modified', 'name') AS time_from,
    json_valid(content) AS is_valid
FROM named
