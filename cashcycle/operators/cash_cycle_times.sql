-- Median days from order to full dispatch, delivery and full payment, per order month and zone manager.
WITH money AS (SELECT order_id, SUM(amount) AS paid FROM payments GROUP BY order_id),
o AS (
  SELECT o.*, GREATEST(paid_amount - COALESCE(money.paid, 0), 0) AS booked
  FROM dealer_orders o LEFT JOIN money ON money.order_id = o.id WHERE qty > 0 AND amount > 0
),
sent AS (
  SELECT order_id, dispatch_date, SUM(dispatch_qty) OVER (PARTITION BY order_id ORDER BY dispatch_date, id ROWS UNBOUNDED PRECEDING) AS qty
  FROM dispatch
),
received AS (
  SELECT order_id, date, SUM(amount) OVER (PARTITION BY order_id ORDER BY date, id ROWS UNBOUNDED PRECEDING) AS amount
  FROM payments
),
days AS (
  SELECT o.order_date, employee_id,
    (SELECT MIN(dispatch_date)::DATE FROM sent WHERE sent.order_id = o.id AND sent.qty >= o.qty) - o.order_date::DATE AS dispatch,
    (SELECT MIN(COALESCE(delivery_date, upload_date::DATE)) FROM delivery_proof d WHERE d.order_id = o.id) - o.order_date::DATE AS delivery,
    CASE WHEN booked >= o.amount THEN 0 ELSE
      (SELECT MIN(date)::DATE FROM received r WHERE r.order_id = o.id AND booked + r.amount >= o.amount) - o.order_date::DATE END AS payment
  FROM o
)
SELECT YEAR(order_date) AS year, MONTH(order_date) AS month, COALESCE(zm_name, 'Unassigned') AS zm_name, COUNT(*) AS orders,
       COUNT(dispatch) AS dispatched, COUNT(delivery) AS delivered, COUNT(payment) AS paid,
       MEDIAN(dispatch)::DOUBLE AS dispatch_days, MEDIAN(delivery)::DOUBLE AS delivery_days, MEDIAN(payment)::DOUBLE AS payment_days
FROM days LEFT JOIN employees e ON e.id = employee_id
GROUP BY ALL
