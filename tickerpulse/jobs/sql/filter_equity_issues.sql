result AS (SELECT * FROM dir_equities)
