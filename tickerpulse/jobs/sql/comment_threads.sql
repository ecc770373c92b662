-- Reply threads from the top down; comments that no top leads to are in or under a loop.
parents AS (
    SELECT f.id AS comment_id, f.post_id, p.id AS parent_comment_id,
           coalesce(starts_with(f.parent_id, 't1_'), false) AND p.id IS NULL AS parent_missing
    FROM comment_first f
    LEFT JOIN comment_first p ON starts_with(f.parent_id, 't1_') AND p.id = substr(f.parent_id, 4) AND p.post_id = f.post_id
),
down AS (
    SELECT comment_id, comment_id AS root_comment_id, CAST(0 AS BIGINT) AS depth FROM parents WHERE parent_comment_id IS NULL
    UNION ALL
    SELECT c.comment_id, d.root_comment_id, d.depth + 1
    FROM down d JOIN parents c ON c.parent_comment_id = d.comment_id
),
result AS (
    SELECT p.comment_id, post_id, parent_comment_id, parent_missing, root_comment_id, depth
    FROM parents p LEFT JOIN down USING (comment_id)
)
