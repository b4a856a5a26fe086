-- Incentive per order day, dealer name, party type and rep at rate 2.
WITH g AS (
  SELECT CAST(o.order_date AS DATE) AS incentive_date, d.dealer_name AS party_name,
         COALESCE(d.party_type, 'PACS') AS party_type, o.employee_id,
         COUNT(*) AS total_orders, SUM(o.amount) AS total_sales
  FROM dealer_orders o LEFT JOIN dealers d ON d.id = o.dealer_id
  GROUP BY 1, 2, 3, 4
), r AS (
  SELECT g.*, CASE WHEN party_type = 'NON_PACS' THEN 0.125 ELSE 0.225 END AS d FROM g
)
SELECT incentive_date, party_name, party_type, r.employee_id,
       CASE WHEN r.employee_id IS NULL THEN NULL
            ELSE COALESCE(e.emp_code, 'Emp' || substr(lpad(CAST(r.employee_id AS VARCHAR), 3, '0'), 1, 3)) END AS employee_code,
       e.name AS employee_name, e.designation, e.zm_name, total_orders, total_sales,
       CAST(d * 100 AS DECIMAL(4,2)) AS deduction_percent,
       round(total_sales * d, 2) AS deducted_amount,
       2 AS incentive_percent,
       round(total_sales * (1 - d) * 0.02, 2) AS incentive
FROM r LEFT JOIN employees e ON e.id = r.employee_id
WHERE round(total_sales * (1 - d) * 0.02, 2) > 0
