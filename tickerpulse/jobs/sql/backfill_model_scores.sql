-- The daily table when scored items without a model score are judged by their exclamation and question marks.
judged AS (
    SELECT item_kind, item_id,
           sign(CAST(len(text) - len(replace(text, '!', '')) AS INT) - CAST(len(text) - len(replace(text, '?', '')) AS INT)) AS s
    FROM item_text_rows
),
model_scores AS (
    SELECT 'post' AS item_kind, post_id AS item_id, finbert_signed FROM post_scores
    UNION ALL
    SELECT 'comment', comment_id, finbert_signed FROM comment_scores
),
fresh AS (
    SELECT ticker, date,
           CASE WHEN sum(w) = 0 THEN NULL
                ELSE CAST(sum(CAST(coalesce(g.finbert_signed, j.s) * w AS DECIMAL(38, 10))) AS DOUBLE) / CAST(sum(w) AS DOUBLE) END AS sentiment,
           CAST(count(*) AS BIGINT) AS count, CAST(sum(w) AS BIGINT) AS weight_sum
    FROM mention_rows JOIN judged j USING (item_kind, item_id) JOIN model_scores g USING (item_kind, item_id)
    GROUP BY ticker, date
),
result AS (
    SELECT * FROM fresh
    UNION ALL
    SELECT DISTINCT h.ticker, h.date, h.sentiment, h.count, h.weight_sum FROM daily_history h ANTI JOIN fresh USING (ticker, date)
)
