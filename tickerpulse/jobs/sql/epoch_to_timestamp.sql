-- Every distinct creation time as an instant.
result AS (
    SELECT DISTINCT created_utc, make_timestamp(CAST(floor(created_utc) AS BIGINT) * 1000000 + CAST(round_even((created_utc - floor(created_utc)) * 1000000, 0) AS BIGINT)) AS ts
    FROM (SELECT created_utc FROM raw_posts UNION ALL SELECT created_utc FROM raw_comments)
    WHERE created_utc IS NOT NULL
)
