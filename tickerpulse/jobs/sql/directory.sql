-- Directory data lines keyed by their own file's header, and the symbol
-- universe built from them.
dir_lines AS (
    SELECT * FROM directory_lines WHERE NOT starts_with(line, 'File Creation Time:') AND line <> ''
),
dir_headers AS (
    SELECT file, string_split(line, '|') AS names FROM dir_lines WHERE line_no = 1
),
dir_rows AS (
    SELECT l.file, l.line_no, h.names, string_split(l.line, '|') AS vals
    FROM dir_lines l JOIN dir_headers h USING (file)
    WHERE l.line_no > 1
),
dir_union AS (
    SELECT file, line_no,
           vals[list_position(names, 'Symbol')] AS symbol,
           vals[list_position(names, 'ACT Symbol')] AS act_symbol,
           vals[list_position(names, 'ETF')] AS etf,
           vals[list_position(names, 'Test Issue')] AS test_issue,
           vals[list_position(names, 'NextShares')] AS nextshares
    FROM dir_rows
),
dir_equities AS (
    SELECT file, line_no, symbol FROM dir_union
    WHERE NOT (coalesce(upper(etf) = 'Y', false) OR coalesce(upper(test_issue) = 'Y', false)
               OR coalesce(upper(nextshares) = 'Y', false))
),
dir_normalized AS (
    SELECT file, line_no, symbol AS raw,
           regexp_extract(upper(regexp_replace(regexp_replace(symbol,
               '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\p{Z}]+', ''), '[\s\x{0b}\x{1c}-\x{1f}\x{85}\p{Z}]+$', '')),
               '^[^./-]*') AS normalized
    FROM dir_union WHERE symbol IS NOT NULL
),
dir_valid AS (
    SELECT e.file, e.line_no, n.normalized AS symbol
    FROM dir_equities e JOIN dir_normalized n USING (file, line_no)
    WHERE regexp_full_match(n.normalized, '\p{L}{1,5}')
),
symbol_universe AS (
    SELECT DISTINCT symbol FROM dir_valid
),
-- The same over the symbol columns of all directories.
all_listed AS (
    SELECT DISTINCT symbol
    FROM (
        SELECT regexp_extract(upper(regexp_replace(regexp_replace(coalesce(symbol, act_symbol),
                   '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\p{Z}]+', ''), '[\s\x{0b}\x{1c}-\x{1f}\x{85}\p{Z}]+$', '')),
                   '^[^./-]*') AS symbol
        FROM dir_union
        WHERE NOT (coalesce(upper(etf) = 'Y', false) OR coalesce(upper(test_issue) = 'Y', false)
                   OR coalesce(upper(nextshares) = 'Y', false))
    )
    WHERE regexp_full_match(symbol, '\p{L}{1,5}')
)
