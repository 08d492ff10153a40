-- Audit entries resolved to the patient of the row they touched.
WITH t AS (
  SELECT 'patients' AS table_name, patient_id AS record_id, patient_id FROM patients
  UNION ALL SELECT 'appointments', appointment_id, patient_id FROM appointments
  UNION ALL SELECT 'medical_records', record_id, patient_id FROM medical_records
  UNION ALL SELECT 'prescriptions', prescription_id, patient_id FROM prescriptions
)
SELECT DISTINCT t.patient_id, a.log_id, a.user_id, a.action, a.table_name, a.accessed_at
FROM audit_logs a JOIN t ON a.table_name = t.table_name AND a.record_id = t.record_id
WHERE t.patient_id IS NOT NULL
