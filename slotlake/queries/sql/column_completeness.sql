SELECT source, column_name, count(*) AS non_null_count
FROM (
    UNPIVOT (SELECT COLUMNS(*)::VARCHAR FROM silver_classes WHERE source NOT ILIKE '%test%')
    ON COLUMNS(* EXCLUDE (source)) INTO NAME column_name VALUE cell
)
GROUP BY source, column_name
