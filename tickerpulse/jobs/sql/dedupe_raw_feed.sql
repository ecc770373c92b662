-- How often each distinct feed row was landed.
result AS (
    SELECT 'raw_posts' AS source, batch_id, seq, CAST(count(*) AS BIGINT) AS copies FROM raw_posts GROUP BY batch_id, seq
    UNION ALL
    SELECT 'raw_comments', batch_id, seq, CAST(count(*) AS BIGINT) FROM raw_comments GROUP BY batch_id, seq
)
