-- Printable statement lines for every ledger entry.
WITH o AS (
  SELECT o.*, p.name AS product_name, p.product_code, e.name AS employee_name, e.zm_name
  FROM dealer_orders o LEFT JOIN products p ON p.id = o.product_id LEFT JOIN employees e ON e.id = o.employee_id
), x AS (
  SELECT dealer_id, 'ORDER' AS type, id AS ref_id, order_date AS date, amount AS debit, CAST(0 AS DECIMAL(10,2)) AS credit,
         qty, rate, notes, CAST(NULL AS VARCHAR) AS mode, CAST(NULL AS VARCHAR) AS reference_no,
         product_name, product_code, employee_name, zm_name
  FROM o
  UNION ALL
  SELECT o.dealer_id, 'PAYMENT', p.id, p.date, CAST(0 AS DECIMAL(10,2)), p.amount, o.qty, o.rate, p.notes, p.mode,
         p.reference_no, o.product_name, o.product_code, o.employee_name, o.zm_name
  FROM payments p JOIN o ON o.id = p.order_id
), b AS (
  SELECT *, SUM(debit - credit) OVER (PARTITION BY dealer_id ORDER BY date, type, ref_id
                                      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS balance
  FROM x
)
SELECT dealer_id, type, ref_id, strftime(date, '%-d/%-m/%Y') AS day,
       CASE WHEN type = 'PAYMENT'
            THEN COALESCE(NULLIF(mode, ''), '-') || CASE WHEN NULLIF(reference_no, '') IS NOT NULL THEN ' / ' || reference_no ELSE '' END
            ELSE trim(COALESCE(NULLIF(product_code, ''), '') || ' ' || COALESCE(NULLIF(product_name, ''), '-')) END AS particulars,
       CASE WHEN type = 'PAYMENT' THEN '-' ELSE CAST(COALESCE(qty, 0) AS VARCHAR) END AS qty,
       CASE WHEN type = 'PAYMENT' THEN '-' ELSE 'Rs ' || CAST(rate AS VARCHAR) END AS rate,
       COALESCE(NULLIF(employee_name, ''), '-') || ' / ' || COALESCE(NULLIF(zm_name, ''), '-') AS rep,
       CASE WHEN debit = 0 THEN '-' ELSE 'Rs ' || CAST(debit AS VARCHAR) END AS debit,
       CASE WHEN credit = 0 THEN '-' ELSE 'Rs ' || CAST(credit AS VARCHAR) END AS credit,
       'Rs ' || CAST(CAST(balance AS DECIMAL(38,2)) AS VARCHAR) AS balance,
       CASE WHEN type = 'PAYMENT'
            THEN COALESCE(NULLIF(notes, ''), '-') || CASE WHEN NULLIF(reference_no, '') IS NOT NULL THEN ' / Ref: ' || reference_no ELSE '' END
            ELSE COALESCE(NULLIF(notes, ''), '-') END AS notes
FROM b
