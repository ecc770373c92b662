-- Feed rows the ingest cannot store, with the first failing rule.
result AS (
    SELECT 'raw_posts' AS source, batch_id, seq, id,
           CASE WHEN id IS NULL THEN 'missing_id' ELSE 'missing_created' END AS reason
    FROM (SELECT DISTINCT * FROM raw_posts)
    WHERE id IS NULL OR created_utc IS NULL
    UNION ALL
    SELECT 'raw_comments', batch_id, seq, id,
           CASE WHEN kind IS DISTINCT FROM 'comment' THEN 'bad_kind'
                WHEN id IS NULL THEN 'missing_id'
                WHEN post_id IS NULL THEN 'missing_post'
                ELSE 'missing_created' END
    FROM (SELECT DISTINCT * FROM raw_comments)
    WHERE kind IS DISTINCT FROM 'more'
      AND (kind IS DISTINCT FROM 'comment' OR id IS NULL OR post_id IS NULL OR created_utc IS NULL)
)
