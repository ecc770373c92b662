-- Every mention with its part in the sentiment of its ticker and day.
weighed AS (SELECT *, sum(w) OVER (PARTITION BY ticker, date) AS total FROM mention_rows),
result AS (
    SELECT m.ticker, m.date,
           row_number() OVER (PARTITION BY m.ticker, m.date ORDER BY abs(round(s * w, 10)) DESC, item_kind, item_id) AS rank,
           item_kind, item_id, round(s * w / total, 10) AS contribution, p.permalink
    FROM weighed m LEFT JOIN stored_comments c ON item_kind = 'comment' AND c.comment_id = item_id
    JOIN stored_posts p ON p.post_id = coalesce(c.post_id, item_id)
    WHERE total <> 0
)
