-- Every dealer's ledger entries with their order's details.
WITH o AS (
  SELECT o.*, p.name AS product_name, p.product_code, e.name AS employee_name, e.emp_code AS employee_code, e.zm_name,
         d.dealer_name, d.phone AS mobile, d.address
  FROM dealer_orders o LEFT JOIN products p ON p.id = o.product_id LEFT JOIN employees e ON e.id = o.employee_id
  LEFT JOIN dealers d ON d.id = o.dealer_id
)
SELECT dealer_id, 'ORDER' AS type, id AS ref_id, order_date AS date, amount AS debit, CAST(0 AS DECIMAL(10,2)) AS credit,
       qty, rate, amount, payment_type, paid_amount, outstanding, payment_status, status, credit_due_date,
       recovery_due_date, notes, product_name, product_code, employee_name, employee_code, zm_name, dealer_name,
       mobile, address, id AS order_id, CAST(NULL AS VARCHAR) AS mode, CAST(NULL AS VARCHAR) AS reference_no
FROM o
UNION ALL
SELECT o.dealer_id, 'PAYMENT', p.id, p.date, CAST(0 AS DECIMAL(10,2)), p.amount,
       o.qty, o.rate, o.amount, o.payment_type, o.paid_amount, o.outstanding, o.payment_status, p.status,
       o.credit_due_date, o.recovery_due_date, p.notes, o.product_name, o.product_code, o.employee_name,
       o.employee_code, o.zm_name, o.dealer_name, o.mobile, o.address, p.order_id, p.mode, p.reference_no
FROM payments p JOIN o ON o.id = p.order_id
