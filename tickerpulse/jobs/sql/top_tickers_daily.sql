-- The ten most mentioned tickers of each day.
result AS (
    SELECT date, CAST(row_number() OVER (PARTITION BY date ORDER BY count(*) DESC, ticker) AS BIGINT) AS rank,
           ticker, CAST(count(*) AS BIGINT) AS mentions
    FROM item_link_rows GROUP BY date, ticker
    QUALIFY rank <= 10
)
