-- Orders numbered 1.. by order date, then id.
SELECT id, order_date, row_number() OVER (ORDER BY order_date, id) AS serial_no FROM dealer_orders
