-- Links without the stop-listed symbols.
links AS (
    SELECT 'post' AS item_kind, post_id AS item_id, ticker FROM post_links
    UNION ALL SELECT 'comment', comment_id, ticker FROM comment_links
),
result AS (
    SELECT * FROM links l WHERE NOT EXISTS (SELECT 1 FROM stop_symbols s WHERE s.symbol = l.ticker)
)
