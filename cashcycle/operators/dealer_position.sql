-- One line per dealer: receivables, overdue, unused advances, ledger balance as of 2026-04-01.
WITH o AS (
  SELECT dealer_id, COUNT(*) AS orders,
         SUM(CASE WHEN outstanding > 0 THEN outstanding ELSE 0 END) AS owed,
         SUM(CASE WHEN outstanding > 0 AND COALESCE(recovery_due_date, credit_due_date) < DATE '2026-04-01' THEN outstanding ELSE 0 END) AS overdue,
         SUM(amount) AS debits
  FROM dealer_orders GROUP BY 1
), cr AS (
  SELECT o.dealer_id, SUM(p.amount) AS credits FROM payments p JOIN dealer_orders o ON o.id = p.order_id GROUP BY 1
), pos AS (
  SELECT advance_payment_id, SUM(CASE WHEN adjusted_amount > 0 THEN adjusted_amount ELSE 0 END) AS p
  FROM advance_payment_adjustments GROUP BY 1
), adv AS (
  SELECT a.dealer_id, SUM(a.amount) - SUM(COALESCE(pos.p, 0)) AS avail
  FROM advance_payments a LEFT JOIN pos ON pos.advance_payment_id = a.id GROUP BY 1
)
SELECT d.id AS dealer_id, d.dealer_name, COALESCE(o.orders, 0) AS orders, COALESCE(o.owed, 0) AS outstanding,
       COALESCE(o.overdue, 0) AS overdue, COALESCE(adv.avail, 0) AS advance_available,
       COALESCE(o.debits, 0) - COALESCE(cr.credits, 0) AS ledger_balance
FROM dealers d LEFT JOIN o ON o.dealer_id = d.id LEFT JOIN cr ON cr.dealer_id = d.id LEFT JOIN adv ON adv.dealer_id = d.id
