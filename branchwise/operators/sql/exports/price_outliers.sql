-- Purchases far from the commodity's median price by a robust z-score.
-- Medians are taken at six places so the mean of two middle values is exact.
, priced AS (SELECT * FROM cur_purchases WHERE commodity_no IS NOT NULL AND unit_price IS NOT NULL),
medians AS (
    SELECT branch, commodity_no, median(CAST(unit_price AS DECIMAL(14, 6))) AS median_price
    FROM priced GROUP BY ALL HAVING count(*) >= 5),
mads AS (
    SELECT p.branch, p.commodity_no, any_value(m.median_price) AS median_price,
           median(CAST(abs(p.unit_price - m.median_price) AS DECIMAL(14, 6))) AS mad
    FROM priced p JOIN medians m ON m.branch = p.branch AND m.commodity_no = p.commodity_no GROUP BY ALL)
SELECT p.branch, p.transaction_no, p.commodity_no, p.unit_price, m.median_price, m.mad,
       CAST(p.unit_price - m.median_price AS DOUBLE) / (1.4826 * CAST(m.mad AS DOUBLE)) AS robust_z
FROM priced p JOIN mads m ON m.branch = p.branch AND m.commodity_no = p.commodity_no
WHERE m.mad > 0 AND abs(CAST(p.unit_price - m.median_price AS DOUBLE) / (1.4826 * CAST(m.mad AS DOUBLE))) > 5
