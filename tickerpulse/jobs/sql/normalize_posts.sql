-- Accepted post rows with defaults applied.
result AS (
    SELECT batch_id, seq, listing, id, community, author,
           coalesce(title, '') AS title, coalesce(selftext, '') AS selftext,
           coalesce(url, '') AS url, coalesce(permalink, '') AS permalink,
           CAST(coalesce(score, 0) AS BIGINT) AS score, CAST(coalesce(num_comments, 0) AS BIGINT) AS num_comments,
           make_timestamp(CAST(round(created_utc * 1000000) AS BIGINT)) AS created_utc
    FROM (SELECT DISTINCT * FROM raw_posts)
    WHERE id IS NOT NULL AND created_utc IS NOT NULL
)
