-- Stored posts, comments and their links as the ingest builds them from the
-- landed feed, and the mentions and daily rows derived from them.
kept_posts AS (
    SELECT *
    FROM (SELECT DISTINCT * FROM raw_posts)
    WHERE listing IN ('stocks', 'wallstreetbets', 'investing')
    QUALIFY dense_rank() OVER (PARTITION BY batch_id, listing ORDER BY seq) <= 200
        AND id IS NOT NULL AND created_utc IS NOT NULL
),
kept_comments AS (
    SELECT c.*
    FROM (SELECT DISTINCT * FROM raw_comments) c
    SEMI JOIN kept_posts p ON p.batch_id = c.batch_id AND p.id = c.post_id
    WHERE c.kind = 'comment' AND c.id IS NOT NULL AND c.post_id IS NOT NULL AND c.created_utc IS NOT NULL
),
post_first AS (
    SELECT * FROM kept_posts QUALIFY row_number() OVER (PARTITION BY id ORDER BY batch_id, seq) = 1
),
post_last AS (
    SELECT id, score, num_comments FROM kept_posts
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY batch_id DESC, seq DESC) = 1
),
stored_posts AS (
    SELECT f.id AS post_id,
           f.listing AS community,
           'u_' || coalesce(nullif(f.author, ''), 'deleted') AS username,
           coalesce(f.title, '') AS title,
           coalesce(f.selftext, '') AS selftext,
           coalesce(f.url, '') AS url,
           coalesce(f.permalink, '') AS permalink,
           CAST(coalesce(l.score, 0) AS BIGINT) AS score,
           CAST(coalesce(l.num_comments, 0) AS BIGINT) AS num_comments,
           make_timestamp(CAST(floor(f.created_utc) AS BIGINT) * 1000000 + CAST(round_even((f.created_utc - floor(f.created_utc)) * 1000000, 0) AS BIGINT)) AS created_utc
    FROM post_first f JOIN post_last l USING (id)
),
comment_first AS (
    SELECT * FROM kept_comments QUALIFY row_number() OVER (PARTITION BY id ORDER BY batch_id, seq) = 1
),
comment_last AS (
    SELECT id, score FROM kept_comments
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY batch_id DESC, seq DESC) = 1
),
stored_comments AS (
    SELECT f.id AS comment_id,
           f.post_id,
           'u_' || coalesce(nullif(f.author, ''), 'deleted') AS username,
           coalesce(f.body, '') AS body,
           CAST(coalesce(l.score, 0) AS BIGINT) AS score,
           make_timestamp(CAST(floor(f.created_utc) AS BIGINT) * 1000000 + CAST(round_even((f.created_utc - floor(f.created_utc)) * 1000000, 0) AS BIGINT)) AS created_utc,
           CAST(NULL AS VARCHAR) AS parent_comment_id
    FROM comment_first f JOIN comment_last l USING (id)
),
post_links AS (
    SELECT DISTINCT id AS post_id,
           unnest(list_filter(
               regexp_extract_all(coalesce(title, '') || ' ' || coalesce(selftext, ''), '[\p{L}\p{N}_]+'),
               lambda x: regexp_full_match(x, '[A-Z]{1,5}'))) AS ticker
    FROM kept_posts
),
comment_links AS (
    SELECT DISTINCT id AS comment_id,
           unnest(list_filter(
               regexp_extract_all(coalesce(body, ''), '[\p{L}\p{N}_]+'),
               lambda x: regexp_full_match(x, '[A-Z]{1,5}'))) AS ticker
    FROM kept_comments
),
post_mention_rows AS (
    SELECT p.post_id, k.ticker, CAST(p.created_utc AS DATE) AS date,
           coalesce(s.finbert_signed, s.vader_compound) AS s,
           greatest(p.score, 0) AS w
    FROM stored_posts p JOIN post_links k USING (post_id) JOIN post_scores s USING (post_id)
),
comment_mention_rows AS (
    SELECT c.comment_id, k.ticker, CAST(c.created_utc AS DATE) AS date,
           coalesce(s.finbert_signed, s.vader_compound) AS s,
           greatest(c.score, 0) AS w
    FROM stored_comments c JOIN comment_links k USING (comment_id) JOIN comment_scores s USING (comment_id)
),
mention_rows AS (
    SELECT 'post' AS item_kind, post_id AS item_id, ticker, date, s, w FROM post_mention_rows
    UNION ALL
    SELECT 'comment', comment_id, ticker, date, s, w FROM comment_mention_rows
),
daily_rows AS (
    SELECT ticker, date,
           CASE WHEN sum(w) = 0 THEN NULL
                ELSE CAST(sum(CAST(s * w AS DECIMAL(38, 10))) AS DOUBLE) / CAST(sum(w) AS DOUBLE) END AS sentiment,
           CAST(count(*) AS BIGINT) AS count,
           CAST(sum(w) AS BIGINT) AS weight_sum
    FROM mention_rows
    GROUP BY ticker, date
),
item_link_rows AS (
    SELECT 'post' AS item_kind, p.post_id AS item_id, k.ticker, CAST(p.created_utc AS DATE) AS date, p.username
    FROM stored_posts p JOIN post_links k USING (post_id)
    UNION ALL
    SELECT 'comment', c.comment_id, k.ticker, CAST(c.created_utc AS DATE), c.username
    FROM stored_comments c JOIN comment_links k USING (comment_id)
),
daily_table AS (
    SELECT * FROM daily_rows
    UNION ALL
    SELECT DISTINCT h.ticker, h.date, h.sentiment, h.count, h.weight_sum
    FROM daily_history h ANTI JOIN daily_rows d USING (ticker, date)
),
item_text_rows AS (
    SELECT 'post' AS item_kind, post_id AS item_id, username, created_utc, title || ' ' || selftext AS text FROM stored_posts
    UNION ALL
    SELECT 'comment', comment_id, username, created_utc, body FROM stored_comments
)
