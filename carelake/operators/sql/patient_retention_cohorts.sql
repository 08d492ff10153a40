WITH visits AS (
  SELECT patient_id, date_trunc('month', appointment_date)::DATE AS visit_month
  FROM appointments
  WHERE status = 'completed' AND patient_id IS NOT NULL AND appointment_date < TIMESTAMP '2025-07-01'
), joined AS (SELECT patient_id, min(visit_month) AS cohort FROM visits GROUP BY 1),
sizes AS (SELECT cohort, count(*) AS size FROM joined GROUP BY 1)
SELECT cohort, date_diff('month', cohort, visit_month), size, count(DISTINCT patient_id), count(DISTINCT patient_id) / size
FROM visits JOIN joined USING (patient_id) JOIN sizes USING (cohort)
GROUP BY 1, 2, 3
