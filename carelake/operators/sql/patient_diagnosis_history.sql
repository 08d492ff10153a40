-- Per patient and normalised diagnosis: distinct charts, first and last chart date.
SELECT patient_id, upper(trim(diagnosis_code)) AS diagnosis_code, count(DISTINCT record_id) AS charts,
       min(visit_date) AS first_visit, max(visit_date) AS last_visit
FROM medical_records
WHERE patient_id IS NOT NULL AND diagnosis_code IS NOT NULL
GROUP BY 1, 2
