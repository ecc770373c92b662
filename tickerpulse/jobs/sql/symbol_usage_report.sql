-- Texts per symbol, and those in which it follows a dollar sign.
words AS (
    SELECT item_kind, item_id, unnest(regexp_extract_all(text, '\$?[\p{L}\p{N}_]+')) AS word FROM item_text_rows
),
used AS (
    SELECT item_kind, item_id, ltrim(word, '$') AS symbol, bool_or(starts_with(word, '$')) AS cashtag
    FROM words WHERE regexp_full_match(word, '\$?[A-Z]{1,5}') GROUP BY ALL
),
result AS (
    SELECT symbol, CAST(count(*) AS BIGINT) AS items, CAST(count(*) FILTER (WHERE cashtag) AS BIGINT) AS cashtag_items,
           symbol IN (SELECT symbol FROM all_listed) AS listed, symbol IN (SELECT symbol FROM stop_symbols) AS stopped
    FROM used GROUP BY symbol
)
