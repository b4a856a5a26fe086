-- Per dealer: advances, positive adjustments and what is left, when positive.
WITH pos AS (
  SELECT advance_payment_id, SUM(CASE WHEN adjusted_amount > 0 THEN adjusted_amount ELSE 0 END) AS p
  FROM advance_payment_adjustments GROUP BY 1
), per AS (
  SELECT a.dealer_id, SUM(a.amount) AS total_advance, SUM(COALESCE(pos.p, 0)) AS total_adjusted
  FROM advance_payments a LEFT JOIN pos ON pos.advance_payment_id = a.id GROUP BY 1
)
SELECT per.dealer_id, d.dealer_name, total_advance, total_adjusted, total_advance - total_adjusted AS available_balance
FROM per LEFT JOIN dealers d ON d.id = per.dealer_id
WHERE total_advance - total_adjusted > 0
