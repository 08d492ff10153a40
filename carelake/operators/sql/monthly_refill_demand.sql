WITH orders AS (
  SELECT DISTINCT ON (prescription_id) prescription_id, lower(trim(medication_name)) AS drug, start_date,
         greatest(coalesce(refills_allowed, 0), 0) AS refills
  FROM prescriptions WHERE medication_name IS NOT NULL AND start_date IS NOT NULL
), fills AS (
  SELECT drug, start_date, unnest(range(0, refills + 1)) AS fill FROM orders
)
SELECT drug, date_trunc('month', start_date + CAST(30 * fill AS INTEGER))::DATE, count(*) FILTER (fill = 0), count(*) FILTER (fill > 0)
FROM fills GROUP BY 1, 2
