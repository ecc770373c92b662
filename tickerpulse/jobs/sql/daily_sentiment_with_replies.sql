-- Daily sentiment of listed symbols; comments that name none count under those of what they reply to.
parents AS (
    SELECT f.id AS comment_id, f.post_id, p.id AS parent_comment_id,
           coalesce(starts_with(f.parent_id, 't1_'), false) AND p.id IS NULL AS parent_missing
    FROM comment_first f
    LEFT JOIN comment_first p ON starts_with(f.parent_id, 't1_') AND p.id = substr(f.parent_id, 4) AND p.post_id = f.post_id
),
own AS (
    SELECT item_kind, item_id, ticker FROM item_link_rows
    WHERE ticker IN (SELECT symbol FROM all_listed) AND ticker NOT IN (SELECT symbol FROM stop_symbols)
),
sources AS (
    SELECT comment_id, comment_id AS source FROM parents WHERE comment_id IN (SELECT item_id FROM own WHERE item_kind = 'comment')
    UNION ALL
    SELECT c.comment_id, d.source FROM sources d JOIN parents c ON c.parent_comment_id = d.comment_id
    WHERE c.comment_id NOT IN (SELECT item_id FROM own WHERE item_kind = 'comment')
),
named AS (
    SELECT item_kind, item_id, ticker, 0 AS inherited FROM own
    UNION ALL
    SELECT 'comment', comment_id, ticker, 1 FROM sources JOIN own ON item_kind = 'comment' AND item_id = source WHERE comment_id <> source
    UNION ALL
    SELECT 'comment', comment_id, ticker, 1 FROM parents JOIN own ON item_kind = 'post' AND item_id = post_id
    WHERE comment_id NOT IN (SELECT comment_id FROM sources)
),
scored AS (
    SELECT 'post' AS item_kind, post_id AS item_id, CAST(created_utc AS DATE) AS date, coalesce(finbert_signed, vader_compound) AS s, greatest(score, 0) AS w
    FROM stored_posts JOIN post_scores USING (post_id)
    UNION ALL
    SELECT 'comment', comment_id, CAST(created_utc AS DATE), coalesce(finbert_signed, vader_compound), greatest(score, 0)
    FROM stored_comments JOIN comment_scores USING (comment_id)
),
result AS (
    SELECT ticker, date,
           round(CAST(sum(CAST(s * w AS DECIMAL(38, 10))) AS DOUBLE) / nullif(CAST(sum(w) AS DOUBLE), 0), 10) AS sentiment,
           CAST(count(*) AS BIGINT) AS count, CAST(sum(w) AS BIGINT) AS weight_sum, CAST(sum(inherited) AS BIGINT) AS inherited
    FROM named JOIN scored USING (item_kind, item_id) GROUP BY ticker, date
)
