-- Links whose symbol is listed.
links AS (
    SELECT 'post' AS item_kind, post_id AS item_id, ticker FROM post_links
    UNION ALL SELECT 'comment', comment_id, ticker FROM comment_links
),
result AS (
    SELECT * FROM links l SEMI JOIN symbol_universe u ON u.symbol = l.ticker
)
