-- Each day's sentiment against the mean of the seven calendar days before it.
known AS (SELECT * FROM daily_table WHERE sentiment IS NOT NULL),
moved AS (
    SELECT d.date, d.ticker, d.sentiment, sum(w.sentiment * w.weight_sum) / nullif(sum(w.weight_sum), 0) AS "trailing"
    FROM known d JOIN known w ON w.ticker = d.ticker AND w.date BETWEEN d.date - 7 AND d.date - 1
    GROUP BY ALL
),
rounded AS (
    SELECT date, ticker, sentiment, round("trailing", 10) AS "trailing", round(sentiment - "trailing", 10) AS shift
    FROM moved WHERE "trailing" IS NOT NULL
),
result AS (
    SELECT date, row_number() OVER (PARTITION BY date ORDER BY abs(shift) DESC, ticker) AS rank, ticker, sentiment, "trailing", shift
    FROM rounded
)
