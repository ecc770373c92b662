-- Stored items without a sentiment row.
result AS (
    SELECT 'post' AS item_kind, post_id AS item_id FROM stored_posts ANTI JOIN post_scores USING (post_id)
    UNION ALL
    SELECT 'comment', comment_id FROM stored_comments ANTI JOIN comment_scores USING (comment_id)
)
