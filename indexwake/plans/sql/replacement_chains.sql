WITH RECURSIVE $inputs,
linked AS (
    SELECT e.event_id, first(p.event_id ORDER BY p.eff_date DESC, p.event_id) AS predecessor_id
    FROM events e
    LEFT JOIN events p
        ON p.index_code = e.index_code AND p.added = e.deleted AND p.eff_date < e.eff_date
    WHERE e.index_code IS NOT NULL
    GROUP BY 1
),
chains AS (
    SELECT *, event_id AS root_event_id, 0 AS depth FROM linked WHERE predecessor_id IS NULL
    UNION ALL
    SELECT l.*, root_event_id, depth + 1
    FROM linked l JOIN chains c ON l.predecessor_id = c.event_id
)
SELECT * FROM chains
