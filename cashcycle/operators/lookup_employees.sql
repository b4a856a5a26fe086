-- Employees named by id in order requests, flagging ids that match none.
WITH r AS (
  SELECT request_id, payload, row_number() OVER (PARTITION BY request_id ORDER BY seq) AS rn
  FROM change_requests WHERE kind IN ('order.create', 'order.update')
), v AS (
  SELECT regexp_replace(payload->>'$.employee_id', '^\s+|\s+$', '', 'g') AS t
  FROM r WHERE rn = 1 AND json_valid(payload) AND json_type(CAST(payload AS JSON)) = 'OBJECT'
), ids AS (SELECT DISTINCT CAST(t AS BIGINT) AS id FROM v WHERE regexp_matches(t, '^-?[0-9]+$'))
SELECT ids.id, e.id IS NOT NULL AS found, e.emp_code, e.name, e.mobile, e.designation, e.zm_name
FROM ids LEFT JOIN employees e ON e.id = ids.id
