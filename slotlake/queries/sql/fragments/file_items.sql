-- The items of the saved captures as JSON values.
WITH documents AS (
    SELECT file_path, source, scraped_at, CASE WHEN is_valid THEN content::JSON END AS document
    FROM (${file_provenance}) JOIN capture_files USING (file_path)
), wrapped AS (
    SELECT *, CASE json_type(document) WHEN 'ARRAY' THEN 'list' ELSE coalesce(list_filter(
        ['data', 'items', 'results', 'classes'], lambda name: json_type(document -> name) = 'ARRAY'
    )[1], 'object') END AS container
    FROM documents
), listed AS (
    SELECT *, list_filter(
        CASE container
            WHEN 'list' THEN document -> '$[*]'
            WHEN 'object' THEN [document]
            ELSE document -> container -> '$[*]'
        END,
        lambda element: json_type(element) = 'OBJECT'
    ) AS objects
    FROM wrapped
)
SELECT file_path, source, scraped_at, container, len(objects) AS file_size,
    (generate_subscripts(objects, 1) - 1)::INTEGER AS pos, unnest(objects) AS element
FROM listed
