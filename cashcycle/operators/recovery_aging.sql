-- Receivables ageing per dealer as of 2026-04-01.
WITH aged AS (
  SELECT dealer_id, outstanding,
         date_diff('day', CAST(order_date AS DATE), DATE '2026-04-01') AS age
  FROM dealer_orders WHERE outstanding > 0
)
SELECT a.dealer_id, d.dealer_name, d.phone AS mobile,
       SUM(CASE WHEN age <= 30 THEN outstanding ELSE 0 END) AS "0_30",
       SUM(CASE WHEN age > 30 AND age <= 60 THEN outstanding ELSE 0 END) AS "31_60",
       SUM(CASE WHEN age > 60 AND age <= 90 THEN outstanding ELSE 0 END) AS "61_90",
       SUM(CASE WHEN age > 90 THEN outstanding ELSE 0 END) AS "90_plus",
       SUM(outstanding) AS total
FROM aged a JOIN dealers d ON d.id = a.dealer_id
GROUP BY a.dealer_id, d.dealer_name, d.phone
