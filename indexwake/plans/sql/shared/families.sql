links AS (
    FROM (
        SELECT change_id, changed_on, upper(trim(old_symbol, (FROM white_space))) AS former,
               upper(trim(new_symbol, (FROM white_space))) AS latter
        FROM symbol_changes
    )
    WHERE former <> '' AND latter <> '' AND former <> latter
),
steps AS (SELECT former AS here, latter AS there FROM links UNION SELECT latter, former FROM links),
reachable AS (
    SELECT here AS symbol, here AS relative FROM steps
    UNION
    SELECT symbol, there FROM reachable JOIN steps ON here = relative
),
families AS (
    SELECT symbol, min(relative) AS family_symbol, count(*) AS family_size
    FROM reachable GROUP BY symbol
)
