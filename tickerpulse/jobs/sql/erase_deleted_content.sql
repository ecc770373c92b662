-- Stored items whose latest valid observation reads as deleted, with the links and score they had.
latest AS (
    SELECT 'post' AS item_kind, id AS item_id, selftext AS marker FROM raw_posts
    WHERE id IS NOT NULL AND created_utc IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY batch_id DESC, seq DESC) = 1
    UNION ALL
    SELECT 'comment', id, body FROM raw_comments
    WHERE kind = 'comment' AND id IS NOT NULL AND post_id IS NOT NULL AND created_utc IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY batch_id DESC, seq DESC) = 1
),
held AS (
    SELECT 'post' AS item_kind, post_id AS item_id, post_id IN (SELECT post_id FROM post_scores) AS scored FROM stored_posts
    UNION ALL
    SELECT 'comment', comment_id, comment_id IN (SELECT comment_id FROM comment_scores) FROM stored_comments
),
linked AS (SELECT item_kind, item_id, count(*) AS links FROM item_link_rows GROUP BY ALL),
result AS (
    SELECT item_kind, item_id, marker, CAST(coalesce(links, 0) AS BIGINT) AS links, scored
    FROM latest JOIN held USING (item_kind, item_id) LEFT JOIN linked USING (item_kind, item_id)
    WHERE marker IN ('[deleted]', '[removed]')
)
