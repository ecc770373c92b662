-- Stored username of every distinct author value.
result AS (
    SELECT DISTINCT author, 'u_' || coalesce(nullif(author, ''), 'deleted') AS username
    FROM (SELECT author FROM raw_posts UNION ALL SELECT author FROM raw_comments WHERE kind = 'comment')
)
