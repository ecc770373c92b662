-- Community, author and post ids of every kept observation.
post_listing AS (
    SELECT batch_id, id, arg_min(listing, seq) AS listing FROM kept_posts GROUP BY batch_id, id
),
result AS (
    SELECT 'post' AS source, batch_id, seq, md5(listing) AS community_id,
           md5('u_' || coalesce(nullif(author, ''), 'deleted')) AS author_id, id AS post_id
    FROM kept_posts
    UNION ALL
    SELECT 'comment', c.batch_id, c.seq, md5(p.listing), md5('u_' || coalesce(nullif(c.author, ''), 'deleted')), c.post_id
    FROM kept_comments c JOIN post_listing p ON p.batch_id = c.batch_id AND p.id = c.post_id
)
