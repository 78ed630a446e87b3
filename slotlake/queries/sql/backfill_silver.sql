SELECT ${silver_columns}
FROM (${chunk_winners})
QUALIFY row_number() OVER (
    PARTITION BY class_id
    ORDER BY CASE WHEN start_ts < ${as_of} THEN chunk_no END NULLS LAST, chunk_no DESC
) = 1
