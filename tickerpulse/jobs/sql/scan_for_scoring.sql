-- Unscored stored posts as a scoring run reads them.
result AS (
    SELECT post_id AS item_id, score, created_utc, title || ' ' || selftext AS text
    FROM stored_posts ANTI JOIN post_scores USING (post_id)
)
