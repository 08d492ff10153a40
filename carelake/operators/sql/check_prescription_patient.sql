-- Orders naming a different patient than the chart they were ordered on.
SELECT DISTINCT 'prescriptions' AS table_name, 'patient_mismatch' AS rule, 'patient_id' AS column_name,
       pr.prescription_id AS row_key, CAST(pr.patient_id AS VARCHAR) AS value
FROM prescriptions pr
JOIN medical_records mr ON pr.record_id = mr.record_id
WHERE pr.patient_id IS NOT NULL AND mr.patient_id IS NOT NULL AND pr.patient_id <> mr.patient_id
