-- Proofs whose order and dealer exist.
SELECT x.*, o.qty AS order_qty, o.pending_qty AS order_pending_qty, p.name AS product_name,
       d.dealer_name, d.phone AS mobile
FROM delivery_proof x JOIN dealer_orders o ON o.id = x.order_id JOIN dealers d ON d.id = o.dealer_id
LEFT JOIN products p ON p.id = o.product_id
