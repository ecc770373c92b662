result AS (SELECT * FROM dir_valid)
