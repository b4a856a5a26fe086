-- Booking requests' rates: entered (rounded half up) or the product's list rate.
WITH r AS (
  SELECT request_id, payload, row_number() OVER (PARTITION BY request_id ORDER BY seq) AS rn
  FROM change_requests WHERE kind = 'order.create'
), f AS (
  SELECT request_id,
         nullif(regexp_replace(payload->>'$.product_id', '^\s+|\s+$', '', 'g'), '') AS pid_text,
         nullif(regexp_replace(payload->>'$.rate', '^\s+|\s+$', '', 'g'), '') AS rate_text
  FROM r WHERE rn = 1 AND json_valid(payload) AND json_type(CAST(payload AS JSON)) = 'OBJECT'
), t AS (
  SELECT request_id,
         CASE WHEN TRY_CAST(pid_text AS DECIMAL(38,6)) = floor(TRY_CAST(pid_text AS DECIMAL(38,6)))
              THEN CAST(TRY_CAST(pid_text AS DECIMAL(38,6)) AS BIGINT) END AS product_id,
         rate_text, round(TRY_CAST(rate_text AS DECIMAL(38,10)), 2) AS entered
  FROM f
)
SELECT t.request_id, t.product_id,
       CAST(CASE WHEN t.rate_text IS NOT NULL THEN t.entered ELSE p.rate END AS DECIMAL(10,2)) AS rate,
       CASE WHEN (CASE WHEN t.rate_text IS NOT NULL THEN t.entered ELSE p.rate END) IS NULL THEN NULL
            WHEN t.rate_text IS NOT NULL THEN 'entered' ELSE 'list' END AS rate_source
FROM t LEFT JOIN products p ON p.id = t.product_id
