-- Stored items created within 14 days before the newest creation time in the feed.
clock AS (
    SELECT make_timestamp(CAST(floor(max(created_utc)) AS BIGINT) * 1000000 + CAST(round_even((max(created_utc) - floor(max(created_utc))) * 1000000, 0) AS BIGINT)) AS as_of
    FROM (SELECT created_utc FROM raw_posts UNION ALL SELECT created_utc FROM raw_comments)
),
result AS (
    SELECT 'post' AS item_kind, post_id AS item_id, created_utc FROM stored_posts
    WHERE created_utc >= (SELECT as_of FROM clock) - INTERVAL 14 DAY
    UNION ALL
    SELECT 'comment', comment_id, created_utc FROM stored_comments
    WHERE created_utc >= (SELECT as_of FROM clock) - INTERVAL 14 DAY
)
