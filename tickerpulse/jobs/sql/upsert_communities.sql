result AS (
    SELECT community, md5(community) AS community_id
    FROM (VALUES ('stocks'), ('wallstreetbets'), ('investing')) t(community)
)
