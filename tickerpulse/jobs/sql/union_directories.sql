result AS (SELECT * FROM dir_union)
