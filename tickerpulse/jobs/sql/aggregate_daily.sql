-- The fresh rollup merged into the daily history.
result AS (
    SELECT * FROM daily_rows
    UNION ALL
    SELECT DISTINCT h.ticker, h.date, h.sentiment, h.count, h.weight_sum
    FROM daily_history h ANTI JOIN daily_rows d USING (ticker, date)
)
