result AS (SELECT symbol FROM symbol_universe)
