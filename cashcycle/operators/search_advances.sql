-- Advances whose dealer name contains 'pacs', ignoring case.
WITH pos AS (
  SELECT advance_payment_id, SUM(CASE WHEN adjusted_amount > 0 THEN adjusted_amount ELSE 0 END) AS p
  FROM advance_payment_adjustments GROUP BY 1
)
SELECT a.id, a.dealer_id, d.dealer_name, a.amount, COALESCE(pos.p, 0) AS adjusted_amount,
       a.amount - COALESCE(pos.p, 0) AS available_balance, a.payment_date
FROM advance_payments a JOIN dealers d ON d.id = a.dealer_id LEFT JOIN pos ON pos.advance_payment_id = a.id
WHERE contains(lower(d.dealer_name), 'pacs')
