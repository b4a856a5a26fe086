-- Every order with dealer, product and rep names and codes.
SELECT o.*, d.dealer_name, d.phone AS mobile, p.name AS product_name, p.product_code,
       e.name AS employee_name, e.emp_code AS employee_code
FROM dealer_orders o LEFT JOIN dealers d ON d.id = o.dealer_id LEFT JOIN products p ON p.id = o.product_id
LEFT JOIN employees e ON e.id = o.employee_id
