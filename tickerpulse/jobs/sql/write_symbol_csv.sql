-- Lines of the written symbol file.
result AS (
    SELECT CAST(1 AS BIGINT) AS line_no, 'symbol' AS line
    UNION ALL
    SELECT CAST(1 + row_number() OVER (ORDER BY symbol COLLATE "binary") AS BIGINT), symbol FROM symbol_universe
)
