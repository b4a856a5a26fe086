-- The fourteen dashboard measures over all orders as of 2026-04-01.
WITH o AS (
  SELECT o.*, COALESCE(recovery_due_date, credit_due_date) AS due,
         EXISTS (SELECT 1 FROM dispatch d WHERE d.order_id = o.id) AS has_dispatch
  FROM dealer_orders o
)
SELECT COUNT(*) AS "totalOrders",
       COUNT(*) FILTER (WHERE upper(status) = 'PENDING') AS "pendingOrders",
       COUNT(*) FILTER (WHERE has_dispatch) AS "dispatchedOrders",
       COUNT(*) FILTER (WHERE upper(status) = 'DELIVERED' OR COALESCE(pending_qty, qty) = 0) AS "deliveredOrders",
       COUNT(*) FILTER (WHERE COALESCE(delivered_qty, 0) > 0 AND COALESCE(pending_qty, 0) > 0) AS "partiallyDeliveredOrders",
       COALESCE(SUM(amount), 0) AS "totalSales",
       COALESCE(SUM(paid_amount), 0) AS "totalCollection",
       (SELECT COALESCE(SUM(p.amount), 0) FROM payments p WHERE p.order_id IN (SELECT id FROM dealer_orders)) AS "totalPayment",
       COALESCE(SUM(outstanding), 0) AS outstanding,
       COALESCE(SUM(outstanding) FILTER (WHERE outstanding > 0 AND due < DATE '2026-04-01'), 0) AS "overdueOutstanding",
       COUNT(DISTINCT dealer_id) AS "totalDealers",
       COALESCE(SUM(qty), 0) AS "totalSaleBags",
       COUNT(DISTINCT dealer_id) FILTER (WHERE outstanding > 0) AS "overdueDealers",
       COUNT(*) FILTER (WHERE outstanding > 0 AND due <= DATE '2026-04-01') AS "reminderReady"
FROM o
