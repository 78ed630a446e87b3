WITH dated AS (SELECT source, class_date FROM (${observations}) WHERE class_date IS NOT NULL),
bins AS (
    SELECT source, unnest(range(30))::INTEGER AS bin, min(class_date) AS first_date,
        max(class_date) AS last_date
    FROM dated
    GROUP BY source
)
SELECT source, bin, first_date, last_date,
    count(*) FILTER (
        bin = least(29, coalesce(30 * (class_date - first_date) // nullif(last_date - first_date, 0), 0))
    ) AS observations
FROM bins JOIN dated USING (source)
GROUP BY 1, 2, 3, 4
