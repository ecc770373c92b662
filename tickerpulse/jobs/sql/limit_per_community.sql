-- The first 200 post rows of every listing and run, and their comment rows.
first_rows AS (
    SELECT batch_id, seq, id FROM (SELECT DISTINCT * FROM raw_posts)
    QUALIFY dense_rank() OVER (PARTITION BY batch_id, listing ORDER BY seq) <= 200
),
result AS (
    SELECT 'raw_posts' AS source, batch_id, seq FROM first_rows
    UNION ALL
    SELECT DISTINCT 'raw_comments', c.batch_id, c.seq
    FROM raw_comments c SEMI JOIN first_rows p ON p.batch_id = c.batch_id AND p.id = c.post_id
)
