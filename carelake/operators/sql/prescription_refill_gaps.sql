WITH orders AS (
  SELECT patient_id, lower(trim(medication_name)) AS drug, start_date, frequency, refills_allowed,
         start_date + 30 * (1 + greatest(coalesce(refills_allowed, 0), 0)) AS runs_out
  FROM prescriptions
), starts AS (
  SELECT DISTINCT patient_id, drug, start_date FROM orders
  WHERE patient_id IS NOT NULL AND start_date IS NOT NULL
    AND drug IN (SELECT drug FROM orders WHERE frequency ILIKE '%daily%' AND refills_allowed > 2)
)
SELECT s.patient_id, s.drug, max(o.runs_out), s.start_date, s.start_date - max(o.runs_out)
FROM starts s JOIN orders o ON o.patient_id = s.patient_id AND o.drug = s.drug AND o.start_date < s.start_date
GROUP BY s.patient_id, s.drug, s.start_date
HAVING s.start_date > max(o.runs_out)
