-- Equal texts, apart from white space, that name a symbol and come from several usernames.
spaced AS (
    SELECT * REPLACE (trim(regexp_replace(text, '[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+', ' ', 'g'), ' ') AS text) FROM item_text_rows
),
grouped AS (
    SELECT text,
           list_sort(list_distinct(list_filter(regexp_extract_all(text, '[\p{L}\p{N}_]+'), lambda x: regexp_full_match(x, '[A-Z]{1,5}')))) AS tickers,
           CAST(count(*) AS BIGINT) AS items, CAST(count(DISTINCT username) AS BIGINT) AS authors,
           min(created_utc) AS first_created, max(created_utc) AS last_created
    FROM spaced GROUP BY text
),
result AS (SELECT * FROM grouped WHERE authors >= 2 AND len(tickers) > 0)
