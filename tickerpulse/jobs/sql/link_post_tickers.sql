result AS (SELECT post_id, ticker FROM post_links)
