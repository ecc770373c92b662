-- Tickers with at least a thousandth of all mentions, counted exactly.
counts AS (SELECT ticker, count(*) AS mentions FROM item_link_rows GROUP BY ticker),
result AS (
    SELECT ticker, CAST(mentions AS DOUBLE) AS mentions_estimate FROM counts
    WHERE mentions >= 0.001 * (SELECT sum(mentions) FROM counts)
)
