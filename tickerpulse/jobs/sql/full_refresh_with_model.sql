-- The daily table when unscored items are judged by their exclamation and question marks.
judged AS (
    SELECT item_kind, item_id,
           sign(CAST(len(text) - len(replace(text, '!', '')) AS INT) - CAST(len(text) - len(replace(text, '?', '')) AS INT)) AS s
    FROM item_text_rows
),
scored AS (
    SELECT 'post' AS item_kind, post_id AS item_id, coalesce(finbert_signed, vader_compound) AS s FROM post_scores
    UNION ALL
    SELECT 'comment', comment_id, coalesce(finbert_signed, vader_compound) FROM comment_scores
),
weights AS (
    SELECT 'post' AS item_kind, post_id AS item_id, greatest(score, 0) AS w FROM stored_posts
    UNION ALL
    SELECT 'comment', comment_id, greatest(score, 0) FROM stored_comments
),
fresh AS (
    SELECT ticker, date,
           CASE WHEN sum(w) = 0 THEN NULL
                ELSE CAST(sum(CAST(coalesce(g.s, j.s) * w AS DECIMAL(38, 10))) AS DOUBLE) / CAST(sum(w) AS DOUBLE) END AS sentiment,
           CAST(count(*) AS BIGINT) AS count, CAST(sum(w) AS BIGINT) AS weight_sum
    FROM item_link_rows JOIN judged j USING (item_kind, item_id) JOIN weights USING (item_kind, item_id)
    LEFT JOIN scored g USING (item_kind, item_id)
    GROUP BY ticker, date
),
result AS (
    SELECT * FROM fresh
    UNION ALL
    SELECT DISTINCT h.ticker, h.date, h.sentiment, h.count, h.weight_sum FROM daily_history h ANTI JOIN fresh USING (ticker, date)
)
