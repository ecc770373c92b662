-- Sentiment value and vote weight of every scored stored item.
result AS (
    SELECT 'post' AS item_kind, p.post_id AS item_id, coalesce(s.finbert_signed, s.vader_compound) AS s,
           greatest(p.score, 0) AS w
    FROM stored_posts p JOIN post_scores s USING (post_id)
    UNION ALL
    SELECT 'comment', c.comment_id, coalesce(s.finbert_signed, s.vader_compound), greatest(c.score, 0)
    FROM stored_comments c JOIN comment_scores s USING (comment_id)
)
