-- Payments and dispatches repeating an earlier posting within ten minutes.
WITH p AS (
  SELECT id, date AS t,
         lag(id) OVER (PARTITION BY order_id, amount, mode, reference_no ORDER BY date, id) AS prev_id,
         lag(date) OVER (PARTITION BY order_id, amount, mode, reference_no ORDER BY date, id) AS prev_t
  FROM payments WHERE date IS NOT NULL
), d AS (
  SELECT id, created_at AS t,
         lag(id) OVER (PARTITION BY order_id, dispatch_qty, invoice_no, transport_name, vehicle_no, lr_no, eway_bill, dispatch_date ORDER BY created_at, id) AS prev_id,
         lag(created_at) OVER (PARTITION BY order_id, dispatch_qty, invoice_no, transport_name, vehicle_no, lr_no, eway_bill, dispatch_date ORDER BY created_at, id) AS prev_t
  FROM dispatch WHERE created_at IS NOT NULL
)
SELECT 'payment' AS kind, id, prev_id AS original_id, date_diff('second', prev_t, t) AS gap_seconds
FROM p WHERE prev_id IS NOT NULL AND t - prev_t <= INTERVAL 10 MINUTE
UNION ALL
SELECT 'dispatch', id, prev_id, date_diff('second', prev_t, t)
FROM d WHERE prev_id IS NOT NULL AND t - prev_t <= INTERVAL 10 MINUTE
