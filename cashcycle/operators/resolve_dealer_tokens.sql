-- Dealer tokens of booking requests resolved by id, code or 'deal' + id; lowest id wins.
WITH r AS (
  SELECT request_id, payload, row_number() OVER (PARTITION BY request_id ORDER BY seq) AS rn
  FROM change_requests WHERE kind = 'order.create'
), f AS (
  SELECT request_id, payload->>'$.dealer' AS token
  FROM r WHERE rn = 1 AND json_valid(payload) AND json_type(CAST(payload AS JSON)) = 'OBJECT'
), k AS (
  SELECT CAST(id AS VARCHAR) AS key, id FROM dealers
  UNION ALL SELECT 'deal' || CAST(id AS VARCHAR), id FROM dealers
  UNION ALL SELECT lower(trim(dealer_code)), id FROM dealers WHERE trim(dealer_code) <> ''
), m AS (SELECT key, min(id) AS dealer_id FROM k GROUP BY key)
SELECT f.request_id, f.token, m.dealer_id
FROM f LEFT JOIN m ON m.key = lower(regexp_replace(f.token, '^\s+|\s+$', '', 'g'))
