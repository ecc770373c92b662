result AS (SELECT * FROM comment_mention_rows)
