-- Every username of a kept observation, with its id.
result AS (
    SELECT DISTINCT username, md5(username) AS author_id FROM (
        SELECT 'u_' || coalesce(nullif(author, ''), 'deleted') AS username FROM kept_posts
        UNION ALL
        SELECT 'u_' || coalesce(nullif(author, ''), 'deleted') FROM kept_comments)
)
