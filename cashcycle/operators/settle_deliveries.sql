-- Every order's fulfilment state from its proofs and dispatches.
WITH pr AS (SELECT order_id, SUM(COALESCE(delivered_qty, 0)) AS dq, COUNT(*) AS n FROM delivery_proof GROUP BY 1)
SELECT o.id, COALESCE(pr.dq, 0) AS delivered_qty, greatest(o.qty - COALESCE(pr.dq, 0), 0) AS pending_qty,
       CASE WHEN pr.n IS NOT NULL THEN 'DELIVERED'
            WHEN EXISTS (SELECT 1 FROM dispatch x WHERE x.order_id = o.id) THEN 'DISPATCHED' ELSE 'PENDING' END AS status
FROM dealer_orders o LEFT JOIN pr ON pr.order_id = o.id
