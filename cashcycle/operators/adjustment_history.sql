-- Every adjustment with its order's date and dealer and the linked payment.
SELECT j.id, j.advance_payment_id, j.order_id, p.id AS payment_id, j.adjusted_amount, j.adjustment_date,
       j.created_at, o.order_date, d.dealer_name
FROM advance_payment_adjustments j LEFT JOIN dealer_orders o ON o.id = j.order_id
LEFT JOIN dealers d ON d.id = o.dealer_id LEFT JOIN payments p ON p.id = j.payment_id
