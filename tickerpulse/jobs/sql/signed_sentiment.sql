-- Signed model score of every score row with a model label.
result AS (
    SELECT 'post' AS item_kind, post_id AS item_id, lower(finbert_label) AS label, finbert_conf AS conf,
           CASE lower(finbert_label) WHEN 'positive' THEN 1.0 WHEN 'negative' THEN -1.0 ELSE 0.0 END * finbert_conf AS signed
    FROM post_scores WHERE finbert_label IS NOT NULL
    UNION ALL
    SELECT 'comment', comment_id, lower(finbert_label), finbert_conf,
           CASE lower(finbert_label) WHEN 'positive' THEN 1.0 WHEN 'negative' THEN -1.0 ELSE 0.0 END * finbert_conf
    FROM comment_scores WHERE finbert_label IS NOT NULL
)
