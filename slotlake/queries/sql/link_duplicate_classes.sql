-- Compares all pairs and follows every link, which only small tables allow.
WITH RECURSIVE labels AS (
    SELECT class_id, source, start_ts, list_transform(
        [class_name, instructor, location], lambda v: nullif(lower(trim(v, ${blanks})), '')
    ) AS texts
    FROM silver_classes
), links AS (
    SELECT a.class_id AS near, b.class_id AS far
    FROM labels a JOIN labels b USING (source, start_ts)
    WHERE len(list_filter([1, 2, 3], lambda i: a.texts[i] = b.texts[i])) >= 2
), reached AS (
    SELECT class_id, class_id AS member FROM labels
    UNION
    SELECT class_id, far FROM reached JOIN links ON near = member
)
SELECT class_id, min(member) AS group_id, count(*) AS group_size FROM reached GROUP BY class_id
