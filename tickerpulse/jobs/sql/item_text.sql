-- The first stored text of every item.
result AS (
    SELECT 'post' AS item_kind, post_id AS item_id, title || ' ' || selftext AS text FROM stored_posts
    UNION ALL
    SELECT 'comment', comment_id, body FROM stored_comments
)
