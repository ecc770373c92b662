result AS (SELECT * FROM daily_rows)
