result AS (SELECT comment_id, ticker FROM comment_links)
