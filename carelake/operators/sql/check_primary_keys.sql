-- NULL keys (one row per table) and keys held by two or more rows, in the violation layout.
WITH k AS (
  SELECT 'patients' AS t, 'patient_id' AS c, patient_id AS key FROM patients
  UNION ALL SELECT 'providers', 'provider_id', provider_id FROM providers
  UNION ALL SELECT 'appointments', 'appointment_id', appointment_id FROM appointments
  UNION ALL SELECT 'medical_records', 'record_id', record_id FROM medical_records
  UNION ALL SELECT 'prescriptions', 'prescription_id', prescription_id FROM prescriptions
  UNION ALL SELECT 'audit_logs', 'log_id', log_id FROM audit_logs
)
SELECT t AS table_name, CASE WHEN key IS NULL THEN 'null_key' ELSE 'repeated_key' END AS rule,
       c AS column_name, key AS row_key, CAST(count(*) AS VARCHAR) AS value
FROM k
GROUP BY t, c, key
HAVING key IS NULL OR count(*) >= 2
