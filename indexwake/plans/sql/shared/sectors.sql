sectors AS (
    SELECT upper(trim(symbol, (FROM white_space))) AS listed_symbol,
           valid_from::TIMESTAMP AS listed_from,
           first(nullif(lower(trim(sector, (FROM white_space))), '') ORDER BY listing_id DESC)
               AS sector
    FROM listings WHERE valid_from IS NOT NULL
    GROUP BY 1, 2
)
