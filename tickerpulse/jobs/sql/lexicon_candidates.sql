-- Words that no lexicon token equals, with the mean model judgement of the texts that use them.
judged AS (
    SELECT 'post' AS item_kind, post_id AS item_id, finbert_signed FROM post_scores WHERE finbert_signed IS NOT NULL
    UNION ALL
    SELECT 'comment', comment_id, finbert_signed FROM comment_scores WHERE finbert_signed IS NOT NULL
),
texts AS (SELECT item_kind, item_id, text, finbert_signed FROM item_text_rows JOIN judged USING (item_kind, item_id)),
words AS (
    SELECT DISTINCT item_kind, item_id, finbert_signed, lower(token) AS word
    FROM (
        SELECT item_kind, item_id, finbert_signed,
               unnest(list_transform(string_split_regex(text, '[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+'), lambda x: regexp_replace(x, '^[\x{21}-\x{2f}\x{3a}-\x{40}\x{5b}-\x{60}\x{7b}-\x{7e}]+|[\x{21}-\x{2f}\x{3a}-\x{40}\x{5b}-\x{60}\x{7b}-\x{7e}]+$', '', 'g'))) AS token
        FROM texts
    )
    WHERE len(token) >= 2
),
result AS (
    SELECT word, CAST(count(*) AS BIGINT) AS items, round(avg(finbert_signed), 10) AS mean_signed,
           round(avg(finbert_signed) - (SELECT avg(finbert_signed) FROM texts), 10) AS lean
    FROM words WHERE word NOT IN (SELECT token FROM lexicon) GROUP BY word
)
