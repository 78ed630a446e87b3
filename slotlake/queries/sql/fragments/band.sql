CASE WHEN avg_fill_rate > 75 + 1e-9 THEN 'Good' WHEN avg_fill_rate > 50 + 1e-9 THEN 'Average'
    ELSE 'Low' END
