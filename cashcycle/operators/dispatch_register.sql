-- Dispatches whose order and dealer exist.
SELECT x.*, o.amount AS total_amount, o.status AS order_status, o.qty AS order_qty, o.pending_qty,
       p.name AS product_name, p.product_code, d.dealer_name, d.phone AS mobile
FROM dispatch x JOIN dealer_orders o ON o.id = x.order_id JOIN dealers d ON d.id = o.dealer_id
LEFT JOIN products p ON p.id = o.product_id
