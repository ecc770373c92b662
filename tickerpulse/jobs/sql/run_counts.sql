-- Counts a run reports.
result AS (
    SELECT 'posts_scored' AS metric, CAST(count(*) AS BIGINT) AS value FROM stored_posts ANTI JOIN post_scores USING (post_id)
    UNION ALL
    SELECT 'comments_scored', CAST(count(*) AS BIGINT) FROM stored_comments ANTI JOIN comment_scores USING (comment_id)
    UNION ALL
    SELECT file || '_rows', CAST(count(*) AS BIGINT) FROM dir_rows GROUP BY file
    UNION ALL
    SELECT 'symbols_written', CAST(count(*) AS BIGINT) FROM symbol_universe
)
