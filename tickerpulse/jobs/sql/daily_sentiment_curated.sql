-- The daily rollup over listed, not stop-listed symbols.
curated AS (
    SELECT * FROM mention_rows m
    WHERE NOT EXISTS (SELECT 1 FROM stop_symbols s WHERE s.symbol = m.ticker)
      AND EXISTS (SELECT 1 FROM symbol_universe u WHERE u.symbol = m.ticker)
),
result AS (
    SELECT ticker, date,
           CASE WHEN sum(w) = 0 THEN NULL
                ELSE CAST(sum(CAST(s * w AS DECIMAL(38, 10))) AS DOUBLE) / CAST(sum(w) AS DOUBLE) END AS sentiment,
           CAST(count(*) AS BIGINT) AS count, CAST(sum(w) AS BIGINT) AS weight_sum
    FROM curated GROUP BY ticker, date
)
