-- Stored order state that differs from what the child rows imply.
WITH s AS (SELECT order_id, SUM(amount) AS paid FROM payments GROUP BY 1),
pr AS (SELECT order_id, SUM(COALESCE(delivered_qty, 0)) AS dq, COUNT(*) AS n FROM delivery_proof GROUP BY 1),
x AS (
  SELECT o.*, COALESCE(s.paid, 0) AS r_paid, COALESCE(pr.dq, 0) AS r_dq, pr.n AS r_n,
         EXISTS (SELECT 1 FROM dispatch d WHERE d.order_id = o.id) AS r_dispatched
  FROM dealer_orders o LEFT JOIN s ON s.order_id = o.id LEFT JOIN pr ON pr.order_id = o.id
), r AS (
  SELECT x.*, greatest(amount - r_paid, 0) AS r_owed,
         CASE WHEN r_paid = 0 THEN 'Pending' WHEN greatest(amount - r_paid, 0) = 0 THEN 'Paid' ELSE 'Partial' END AS r_pstatus,
         greatest(qty - r_dq, 0) AS r_pending,
         CASE WHEN r_n IS NOT NULL THEN 'DELIVERED' WHEN r_dispatched THEN 'DISPATCHED' ELSE 'PENDING' END AS r_status
  FROM x
), pairs AS (
  SELECT id, 'paid_amount' AS column_name, CAST(CAST(paid_amount AS DECIMAL(20,2)) AS VARCHAR) AS stored,
         CAST(CAST(r_paid AS DECIMAL(20,2)) AS VARCHAR) AS recomputed FROM r
  UNION ALL SELECT id, 'outstanding', CAST(CAST(outstanding AS DECIMAL(20,2)) AS VARCHAR),
         CAST(CAST(r_owed AS DECIMAL(20,2)) AS VARCHAR) FROM r
  UNION ALL SELECT id, 'payment_status', payment_status, r_pstatus FROM r
  UNION ALL SELECT id, 'delivered_qty', CAST(delivered_qty AS VARCHAR), CAST(r_dq AS VARCHAR) FROM r
  UNION ALL SELECT id, 'pending_qty', CAST(pending_qty AS VARCHAR), CAST(r_pending AS VARCHAR) FROM r
  UNION ALL SELECT id, 'status', status, r_status FROM r
)
SELECT * FROM pairs WHERE stored IS DISTINCT FROM recomputed
