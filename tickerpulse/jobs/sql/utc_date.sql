-- The UTC day of every distinct creation time.
result AS (
    SELECT DISTINCT created_utc, CAST(make_timestamp(CAST(round(created_utc * 1000000) AS BIGINT)) AS DATE) AS date
    FROM (SELECT created_utc FROM raw_posts UNION ALL SELECT created_utc FROM raw_comments)
    WHERE created_utc IS NOT NULL
)
