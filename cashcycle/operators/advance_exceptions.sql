-- Over-adjusted, negative or cross-dealer advances.
WITH per AS (
  SELECT j.advance_payment_id, SUM(j.adjusted_amount) AS signed,
         SUM(CASE WHEN j.adjusted_amount > 0 THEN j.adjusted_amount ELSE 0 END) AS positive, COUNT(*) AS adjustments,
         bool_or(o.dealer_id IS NOT NULL AND o.dealer_id IS DISTINCT FROM a.dealer_id) AS cross_dealer
  FROM advance_payment_adjustments j LEFT JOIN advance_payments a ON a.id = j.advance_payment_id
  LEFT JOIN dealer_orders o ON o.id = j.order_id GROUP BY 1
), x AS (SELECT per.*, a.dealer_id, a.amount FROM per JOIN advance_payments a ON a.id = per.advance_payment_id)
SELECT advance_payment_id, 'over_adjusted' AS rule, dealer_id, amount, signed, positive, adjustments FROM x WHERE signed > amount
UNION ALL
SELECT advance_payment_id, 'negative_balance', dealer_id, amount, signed, positive, adjustments FROM x WHERE amount - positive < 0
UNION ALL
SELECT advance_payment_id, 'cross_dealer', dealer_id, amount, signed, positive, adjustments FROM x WHERE cross_dealer
