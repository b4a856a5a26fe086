-- Orders open for dispatch by their stored figures.
SELECT o.id, o.amount, o.qty, o.pending_qty, o.order_date,
       greatest(o.qty - COALESCE(o.pending_qty, o.qty), 0) AS total_dispatched,
       COALESCE(o.pending_qty, o.qty) AS remaining_qty, o.status, d.dealer_name, d.phone AS mobile
FROM dealer_orders o JOIN dealers d ON d.id = o.dealer_id
WHERE o.status IN ('PENDING', 'PARTIAL') AND COALESCE(o.pending_qty, o.qty) > 0
