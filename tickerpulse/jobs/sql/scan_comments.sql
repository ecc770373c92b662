result AS (SELECT * FROM raw_comments WHERE kind IS DISTINCT FROM 'more')
