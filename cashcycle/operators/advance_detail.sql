-- Advances named by adjustment requests, flagging ids that match none.
WITH ids AS (SELECT DISTINCT target_id AS id FROM change_requests WHERE kind = 'advance.adjust' AND target_id IS NOT NULL),
pos AS (
  SELECT advance_payment_id, SUM(CASE WHEN adjusted_amount > 0 THEN adjusted_amount ELSE 0 END) AS p
  FROM advance_payment_adjustments GROUP BY 1
)
SELECT ids.id, a.id IS NOT NULL AS found, a.dealer_id, a.amount, a.mode, a.reference_no, a.remarks, a.payment_date,
       a.created_at, CASE WHEN a.id IS NOT NULL THEN COALESCE(pos.p, 0) END AS adjusted_amount,
       a.amount - COALESCE(pos.p, 0) AS available_balance
FROM ids LEFT JOIN advance_payments a ON a.id = ids.id LEFT JOIN pos ON pos.advance_payment_id = a.id
