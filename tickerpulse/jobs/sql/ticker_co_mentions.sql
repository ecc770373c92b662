-- Pairs of listed, not stop-listed symbols that one item is linked to.
kept AS (
    SELECT item_kind, item_id, ticker FROM item_link_rows
    WHERE ticker IN (SELECT symbol FROM all_listed) AND ticker NOT IN (SELECT symbol FROM stop_symbols)
),
totals AS (SELECT ticker, count(*) AS n FROM kept GROUP BY ticker),
pairs AS (
    SELECT a.ticker AS ticker_a, b.ticker AS ticker_b, count(*) AS items
    FROM kept a JOIN kept b ON a.item_kind = b.item_kind AND a.item_id = b.item_id AND a.ticker < b.ticker
    GROUP BY ALL
),
result AS (
    SELECT ticker_a, ticker_b, CAST(items AS BIGINT) AS items, items / (x.n + y.n - items) AS overlap
    FROM pairs JOIN totals x ON x.ticker = ticker_a JOIN totals y ON y.ticker = ticker_b
)
