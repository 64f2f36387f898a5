-- Mean values of discounted and plain carts per branch, month and weekday, and their weighted mean per branch.
WITH recon AS ({reconciled_lines}),
carts_found AS (
    SELECT branch, cart_no, cart_date, coalesce(any_value(discount) > 0, false) AS discounted,
           coalesce(sum(gross_revenue), 0) AS gross, coalesce(sum(net_revenue), 0) AS net
    FROM recon GROUP BY ALL),
strata AS (
    SELECT branch, CAST(date_trunc('month', cart_date) AS DATE) AS month, isodow(cart_date) AS weekday,
           count(*) FILTER (discounted) AS discounted_carts, count(*) FILTER (NOT discounted) AS plain_carts,
           avg(gross) FILTER (discounted) - avg(gross) FILTER (NOT discounted) AS gross_effect,
           avg(net) FILTER (discounted) - avg(net) FILTER (NOT discounted) AS net_effect
    FROM carts_found GROUP BY ALL
    HAVING discounted_carts > 0 AND plain_carts > 0)
SELECT 0 AS level, * FROM strata
UNION ALL
SELECT 1, branch, NULL, NULL, sum(discounted_carts), sum(plain_carts),
       sum(gross_effect * discounted_carts) / sum(discounted_carts), sum(net_effect * discounted_carts) / sum(discounted_carts)
FROM strata GROUP BY branch
