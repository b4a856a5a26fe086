-- Ten rep names with the largest incentive at 2 %.
WITH g AS (
  SELECT COALESCE(e.name, 'Unassigned') AS rdm_name,
         round(SUM((o.amount - o.amount * CASE WHEN d.party_type = 'NON_PACS' THEN 0.125 ELSE 0.225 END) * 0.02), 2) AS total_incentive
  FROM dealer_orders o LEFT JOIN employees e ON e.id = o.employee_id LEFT JOIN dealers d ON d.id = o.dealer_id
  GROUP BY 1
)
SELECT CAST(row_number() OVER (ORDER BY total_incentive DESC, rdm_name) AS INTEGER) AS rank, *
FROM g WHERE total_incentive > 0 ORDER BY total_incentive DESC, rdm_name LIMIT 10
