WITH cells AS (
    SELECT weekday_no::INTEGER AS weekday_no,
        dayname(DATE '2024-01-01' + (weekday_no - 1)::INTEGER) AS weekday,
        strftime(timezone('UTC', start_ts), 'h%H') AS hour_label, fill
    FROM range(1, 8) AS week (weekday_no)
    LEFT JOIN (${dashboard_classes}) ON isodow(timezone('UTC', start_ts)) = weekday_no
)
PIVOT cells ON hour_label IN (
    'h00', 'h01', 'h02', 'h03', 'h04', 'h05', 'h06', 'h07', 'h08', 'h09', 'h10', 'h11',
    'h12', 'h13', 'h14', 'h15', 'h16', 'h17', 'h18', 'h19', 'h20', 'h21', 'h22', 'h23'
) USING avg(fill) GROUP BY weekday_no, weekday
