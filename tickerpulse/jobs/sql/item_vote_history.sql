-- Runs of equal counters over the observations of each stored item.
observed AS (
    SELECT 'post' AS item_kind, id AS item_id, batch_id, seq, coalesce(score, 0) AS score, coalesce(num_comments, 0) AS num_comments
    FROM kept_posts
    UNION ALL
    SELECT 'comment', id, batch_id, seq, coalesce(score, 0), NULL FROM kept_comments
),
per_run AS (
    SELECT * FROM observed
    QUALIFY row_number() OVER (PARTITION BY item_kind, item_id, batch_id ORDER BY seq DESC) = 1
),
starts AS (
    SELECT * FROM per_run
    WINDOW w AS (PARTITION BY item_kind, item_id ORDER BY batch_id)
    QUALIFY row_number() OVER w = 1 OR score <> lag(score) OVER w OR num_comments <> lag(num_comments) OVER w
),
result AS (
    SELECT item_kind, item_id, batch_id AS from_batch,
           lead(batch_id) OVER (PARTITION BY item_kind, item_id ORDER BY batch_id) AS to_batch, score, num_comments
    FROM starts
)
