-- Position of each symbol in code-point order.
result AS (
    SELECT symbol, CAST(row_number() OVER (ORDER BY symbol COLLATE "binary") AS BIGINT) AS rank FROM symbol_universe
)
