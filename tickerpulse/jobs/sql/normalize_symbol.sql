result AS (SELECT * FROM dir_normalized)
