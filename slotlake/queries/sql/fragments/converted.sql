-- Both tables, with the counts of the sources in `flipped` turned into the other kind of places.
silver_classes AS (
    SELECT * REPLACE (CASE
        WHEN source NOT IN (FROM flipped) THEN spots_available
        WHEN capacity > 0 THEN capacity::BIGINT - spots_available
    END AS spots_available)
    FROM stored_classes
), numbers AS (
    SELECT *, if(source LIKE 'modal-%', 'capacity', 'availability') AS member, list_transform(
        string_split(${item} ->> member, '/'),
        lambda side: TRY_CAST(regexp_extract(side, ${integer}, 1) AS INTEGER)::BIGINT
    ) AS n
    FROM stored_snapshots
), schedule_snapshots AS (
    SELECT * EXCLUDE (member, n) REPLACE (CASE
        WHEN source NOT IN (FROM flipped) OR n IS NULL THEN raw
        ELSE json_merge_patch(${item}, json_object(
            member, if(len(n) = 2 AND n[2] > 0, (n[2] - n[1]) || ' / ' || n[2], NULL)
        ))::VARCHAR
    END AS raw)
    FROM numbers
)
