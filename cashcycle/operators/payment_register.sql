-- Every payment with its order's money and status, rep, zone manager and dealer.
SELECT p.id, p.order_id, p.amount, p.mode, p.reference_no, p.status, p.notes, p.date,
       o.amount AS invoice_amount, o.outstanding, o.payment_status, e.name AS rdm_name, e.zm_name,
       d.dealer_name, d.phone AS mobile
FROM payments p LEFT JOIN dealer_orders o ON o.id = p.order_id LEFT JOIN employees e ON e.id = o.employee_id
LEFT JOIN dealers d ON d.id = o.dealer_id
