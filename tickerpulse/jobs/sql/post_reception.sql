-- Stored comments per post, and their vote-weighted mood.
discussed AS (
    SELECT c.post_id, count(*) AS comments, count(DISTINCT username) AS commenters,
           round(CAST(sum(CAST(coalesce(s.finbert_signed, s.vader_compound) * greatest(c.score, 0) AS DECIMAL(38, 10))) AS DOUBLE)
               / nullif(sum(greatest(c.score, 0)) FILTER (WHERE s.comment_id IS NOT NULL), 0), 10) AS comment_sentiment
    FROM stored_comments c LEFT JOIN comment_scores s USING (comment_id) GROUP BY c.post_id
),
result AS (
    SELECT p.post_id, coalesce(s.finbert_signed, s.vader_compound) AS post_sentiment,
           CAST(coalesce(comments, 0) AS BIGINT) AS comments, CAST(coalesce(commenters, 0) AS BIGINT) AS commenters, comment_sentiment
    FROM stored_posts p LEFT JOIN post_scores s USING (post_id) LEFT JOIN discussed USING (post_id)
)
