-- One row per touch of every source order with its 1-based position; NULL path = one 'direct' touch, '' none.
SELECT id AS order_id, CAST(pos AS INTEGER) AS position, t[pos] AS source
FROM (
    SELECT id, t, unnest(range(1, len(t) + 1)) AS pos
    FROM (
        SELECT id,
               CASE WHEN source_path IS NULL THEN ['direct']
                    WHEN source_path = '' THEN []::VARCHAR[]
                    ELSE string_split(source_path, '/') END AS t
        FROM rent_orders
    )
)
