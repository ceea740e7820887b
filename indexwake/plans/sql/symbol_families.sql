WITH RECURSIVE $inputs, $families
SELECT symbol, family_symbol, family_size, current_symbol
FROM families
JOIN (
    SELECT family_symbol,
           first(latter ORDER BY changed_on DESC NULLS LAST, change_id DESC) AS current_symbol
    FROM links JOIN families ON symbol = former GROUP BY 1
) USING (family_symbol)
