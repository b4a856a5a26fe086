-- Unused advances against unpaid orders, both oldest first: the overlaps of their running totals.
WITH a AS (
  SELECT id, dealer_id, payment_date,
         amount - COALESCE((SELECT SUM(adjusted_amount) FROM advance_payment_adjustments x WHERE x.advance_payment_id = p.id), 0) AS money
  FROM advance_payments p
),
o AS (
  SELECT id, dealer_id, order_date,
         outstanding - COALESCE((SELECT SUM(adjusted_amount) FROM advance_payment_adjustments x
                                 WHERE x.order_id = p.id AND x.payment_id IS NULL), 0) AS money
  FROM dealer_orders p WHERE outstanding > 0
),
a2 AS (SELECT *, SUM(money) OVER (PARTITION BY dealer_id ORDER BY payment_date, id ROWS UNBOUNDED PRECEDING) AS upto FROM a WHERE money > 0),
o2 AS (SELECT *, SUM(money) OVER (PARTITION BY dealer_id ORDER BY order_date, id ROWS UNBOUNDED PRECEDING) AS upto FROM o WHERE money > 0)
SELECT a2.id AS advance_payment_id, o2.id AS order_id, dealer_id,
       LEAST(a2.upto, o2.upto) - GREATEST(a2.upto - a2.money, o2.upto - o2.money) AS adjusted_amount
FROM a2 JOIN o2 USING (dealer_id)
WHERE LEAST(a2.upto, o2.upto) > GREATEST(a2.upto - a2.money, o2.upto - o2.money)
