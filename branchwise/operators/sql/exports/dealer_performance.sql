-- What each branch buys from each dealer, with its share of the branch's spend.
, per_dealer AS (
    SELECT branch, dealer_no, count(*) AS purchases, CAST(coalesce(sum(quantity), 0) AS BIGINT) AS units,
           CAST(coalesce(sum(quantity * unit_price), 0) AS DECIMAL(28, 2)) AS spend,
           count(DISTINCT commodity_no) AS commodities,
           min(purchase_date) AS first_purchase, max(purchase_date) AS last_purchase
    FROM cur_purchases WHERE dealer_no IS NOT NULL GROUP BY ALL)
SELECT p.*, CAST(p.spend AS DOUBLE) / NULLIF(CAST(sum(p.spend) OVER (PARTITION BY p.branch) AS DOUBLE), 0) AS spend_share,
       EXISTS (SELECT 1 FROM cur_dealers d WHERE d.branch = p.branch AND d.dealer_no = p.dealer_no) AS known
FROM per_dealer p
