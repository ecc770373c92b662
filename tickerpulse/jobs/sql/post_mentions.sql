result AS (SELECT * FROM post_mention_rows)
