-- Every advance with the positive part set against orders and the balance left.
WITH pos AS (
  SELECT advance_payment_id, SUM(CASE WHEN adjusted_amount > 0 THEN adjusted_amount ELSE 0 END) AS p
  FROM advance_payment_adjustments GROUP BY 1
)
SELECT a.*, d.dealer_name, d.phone AS dealer_phone, COALESCE(pos.p, 0) AS adjusted_amount,
       a.amount - COALESCE(pos.p, 0) AS available_balance
FROM advance_payments a LEFT JOIN dealers d ON d.id = a.dealer_id LEFT JOIN pos ON pos.advance_payment_id = a.id
