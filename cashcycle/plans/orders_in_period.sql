-- Orders dated in March of any year.
SELECT id, order_date FROM dealer_orders WHERE month(order_date) = 3
