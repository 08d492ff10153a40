WITH seen AS (
  SELECT patient_id, upper(trim(diagnosis_code)) AS code, max(visit_date) AS last_visit
  FROM medical_records WHERE upper(trim(diagnosis_code)) IN ('I10', 'E11.9') GROUP BY 1, 2
)
SELECT p.patient_id, coalesce(first_name, '') || ' ' || coalesce(last_name, ''), email, code, last_visit,
       DATE '2025-07-01' - last_visit
FROM patients p JOIN seen USING (patient_id)
WHERE DATE '2025-07-01' - last_visit > 180
  AND NOT EXISTS (SELECT 1 FROM appointments a WHERE a.patient_id = p.patient_id AND a.status = 'scheduled'
                  AND a.appointment_date >= TIMESTAMP '2025-07-01')
