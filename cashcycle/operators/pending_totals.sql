-- Footer totals over the pending queue.
WITH disp AS (
  SELECT order_id, SUM(CASE WHEN dispatch_qty > 0 THEN dispatch_qty ELSE 1 END) AS n FROM dispatch GROUP BY 1
), q AS (
  SELECT o.qty, o.outstanding, o.qty - COALESCE(disp.n, 0) AS pend
  FROM dealer_orders o LEFT JOIN disp ON disp.order_id = o.id
)
SELECT COUNT(*) AS orders, COALESCE(SUM(qty), 0) AS ordered_qty, COALESCE(SUM(pend), 0) AS pending_qty,
       COALESCE(SUM(outstanding), 0) AS outstanding
FROM q WHERE pend > 0
