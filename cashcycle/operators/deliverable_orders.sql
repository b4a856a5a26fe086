-- Dispatched orders awaiting a proof.
SELECT o.id, o.qty, o.pending_qty, d.dealer_name
FROM dealer_orders o JOIN dealers d ON d.id = o.dealer_id WHERE o.status = 'DISPATCHED'
