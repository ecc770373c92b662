result AS (SELECT * FROM raw_posts)
