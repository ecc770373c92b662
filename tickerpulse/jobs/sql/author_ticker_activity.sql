-- Linked items per author and ticker, with their share of both totals.
counted AS (SELECT username, ticker, count(*) AS mentions FROM item_link_rows GROUP BY username, ticker),
result AS (
    SELECT username, ticker, CAST(mentions AS BIGINT) AS mentions,
           mentions / sum(mentions) OVER (PARTITION BY username) AS author_share,
           mentions / sum(mentions) OVER (PARTITION BY ticker) AS ticker_share
    FROM counted
)
