result AS (SELECT * FROM mention_rows)
