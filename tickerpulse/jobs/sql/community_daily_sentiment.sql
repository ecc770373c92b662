-- The daily rollup per community; a comment counts in its post's.
community_mentions AS (
    SELECT p.community, m.ticker, m.date, m.s, m.w FROM post_mention_rows m JOIN stored_posts p USING (post_id)
    UNION ALL
    SELECT p.community, m.ticker, m.date, m.s, m.w
    FROM comment_mention_rows m JOIN stored_comments c USING (comment_id) JOIN stored_posts p ON p.post_id = c.post_id
),
result AS (
    SELECT community, ticker, date,
           CASE WHEN sum(w) = 0 THEN NULL
                ELSE CAST(sum(CAST(s * w AS DECIMAL(38, 10))) AS DOUBLE) / CAST(sum(w) AS DOUBLE) END AS sentiment,
           CAST(count(*) AS BIGINT) AS count, CAST(sum(w) AS BIGINT) AS weight_sum
    FROM community_mentions GROUP BY community, ticker, date
)
