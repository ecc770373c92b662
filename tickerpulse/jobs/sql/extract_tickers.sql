-- Distinct candidate symbols of every distinct feed row.
result AS (
    SELECT DISTINCT 'raw_posts' AS source, batch_id, seq,
           unnest(list_filter(
               regexp_extract_all(coalesce(title, '') || ' ' || coalesce(selftext, ''), '[\p{L}\p{N}_]+'),
               lambda x: regexp_full_match(x, '[A-Z]{1,5}'))) AS symbol
    FROM raw_posts
    UNION ALL
    SELECT DISTINCT 'raw_comments', batch_id, seq,
           unnest(list_filter(regexp_extract_all(coalesce(body, ''), '[\p{L}\p{N}_]+'),
                              lambda x: regexp_full_match(x, '[A-Z]{1,5}')))
    FROM raw_comments
)
