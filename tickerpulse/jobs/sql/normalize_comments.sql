-- Accepted comment rows with defaults applied, stored flat.
result AS (
    SELECT batch_id, seq, id, post_id, author, coalesce(body, '') AS body,
           CAST(coalesce(score, 0) AS BIGINT) AS score,
           make_timestamp(CAST(round(created_utc * 1000000) AS BIGINT)) AS created_utc,
           CAST(NULL AS VARCHAR) AS parent_comment_id
    FROM (SELECT DISTINCT * FROM raw_comments)
    WHERE kind = 'comment' AND id IS NOT NULL AND post_id IS NOT NULL AND created_utc IS NOT NULL
)
