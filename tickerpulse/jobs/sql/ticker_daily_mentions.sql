-- Linked posts, linked comments and distinct authors per ticker and day.
result AS (
    SELECT ticker, date,
           CAST(count(*) FILTER (WHERE item_kind = 'post') AS BIGINT) AS post_mentions,
           CAST(count(*) FILTER (WHERE item_kind = 'comment') AS BIGINT) AS comment_mentions,
           CAST(count(DISTINCT username) AS BIGINT) AS authors
    FROM item_link_rows GROUP BY ticker, date
)
