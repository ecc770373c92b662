-- Every linked symbol, with its id.
result AS (
    SELECT DISTINCT ticker AS symbol, md5(ticker) AS ticker_id
    FROM (SELECT ticker FROM post_links UNION ALL SELECT ticker FROM comment_links)
)
