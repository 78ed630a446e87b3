-- The silver row of each class's newest observation in `bronze`.
SELECT ${silver_columns}
FROM (${repaired})
QUALIFY row_number() OVER (PARTITION BY class_id ORDER BY scraped_at DESC, id) = 1
