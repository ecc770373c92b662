-- Post rows of the target listings, unchanged.
result AS (
    SELECT * FROM raw_posts WHERE listing IN ('stocks', 'wallstreetbets', 'investing')
)
