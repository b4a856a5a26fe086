-- Orders with a proof that still owe or have no payment row.
SELECT o.id, o.amount, o.outstanding,
       CASE WHEN o.outstanding > 0 THEN o.outstanding ELSE o.amount END AS payable_amount, d.dealer_name
FROM dealer_orders o LEFT JOIN dealers d ON d.id = o.dealer_id
WHERE o.id IN (SELECT order_id FROM delivery_proof)
  AND (o.outstanding > 0 OR o.id NOT IN (SELECT order_id FROM payments WHERE order_id IS NOT NULL))
