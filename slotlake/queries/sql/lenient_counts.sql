WITH sides AS (
    SELECT id, occupancy, list_transform(
        string_split(replace(occupancy, ' ', ''), '/'),
        lambda side: TRY_CAST(regexp_extract(side, '^[+-]?[0-9]+$') AS INTEGER)
    ) AS counts
    FROM (${observations})
)
SELECT id, occupancy, TRY_CAST(regexp_extract(occupancy, '[0-9][0-9]?') AS INTEGER) AS leading_count,
    counts[1] AS left_count, counts[2] AS right_count
FROM sides
