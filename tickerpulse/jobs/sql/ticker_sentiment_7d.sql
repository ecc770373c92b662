-- Each row of the daily table with the ticker's rows of its last seven calendar days.
result AS (
    SELECT d.ticker, d.date,
           round(sum(w.sentiment * w.weight_sum) / nullif(sum(w.weight_sum) FILTER (WHERE w.sentiment IS NOT NULL), 0), 10) AS sentiment_7d,
           CAST(sum(w.count) AS BIGINT) AS count_7d,
           CAST(coalesce(sum(w.weight_sum) FILTER (WHERE w.sentiment IS NOT NULL), 0) AS BIGINT) AS weight_sum_7d
    FROM daily_table d JOIN daily_table w ON w.ticker = d.ticker AND w.date BETWEEN d.date - 6 AND d.date
    GROUP BY d.ticker, d.date
)
