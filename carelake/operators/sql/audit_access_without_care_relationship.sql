WITH targets AS (
  SELECT 'patients' AS table_name, patient_id AS record_id, patient_id FROM patients
  UNION SELECT 'appointments', appointment_id, patient_id FROM appointments
  UNION SELECT 'medical_records', record_id, patient_id FROM medical_records
  UNION SELECT 'prescriptions', prescription_id, patient_id FROM prescriptions
), links AS (SELECT user_id, provider_id FROM provider_accounts WHERE provider_id IS NOT NULL),
care AS (
  SELECT user_id, patient_id FROM links JOIN appointments USING (provider_id)
  UNION SELECT user_id, patient_id FROM links JOIN medical_records USING (provider_id)
)
SELECT DISTINCT log_id, l.user_id, t.patient_id, l.table_name, l.record_id, accessed_at
FROM audit_logs l JOIN targets t ON t.table_name = l.table_name AND t.record_id = l.record_id AND t.patient_id IS NOT NULL
WHERE action = 'SELECT' AND l.user_id IN (SELECT user_id FROM links)
  AND NOT EXISTS (SELECT 1 FROM care c WHERE c.user_id = l.user_id AND c.patient_id = t.patient_id)
