-- Orders with undispatched bags as of 2026-04-01.
WITH disp AS (
  SELECT order_id, SUM(CASE WHEN dispatch_qty > 0 THEN dispatch_qty ELSE 1 END) AS n FROM dispatch GROUP BY 1
), q AS (
  SELECT o.*, COALESCE(disp.n, 0) AS dispatched_qty, o.qty - COALESCE(disp.n, 0) AS pend
  FROM dealer_orders o LEFT JOIN disp ON disp.order_id = o.id
)
SELECT q.id, q.order_date, d.dealer_name, d.phone AS dealer_phone, p.name AS product_name, p.product_code,
       q.qty AS ordered_qty, q.dispatched_qty, q.pend AS pending_qty, q.pend * q.rate AS pending_amount,
       q.amount AS total_amount, q.paid_amount, q.outstanding, q.status,
       date_diff('day', CAST(q.order_date AS DATE), DATE '2026-04-01') AS days_pending
FROM q LEFT JOIN dealers d ON d.id = q.dealer_id LEFT JOIN products p ON p.id = q.product_id
WHERE q.pend > 0
