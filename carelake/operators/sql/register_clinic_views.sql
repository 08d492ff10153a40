-- Rows and column count of each registered view.
SELECT 'patients' AS view_name, count(*) AS rows, 8 AS columns FROM patients
UNION ALL SELECT 'providers', count(*), 6 FROM providers
UNION ALL SELECT 'appointments', count(*), 6 FROM appointments
UNION ALL SELECT 'medical_records', count(*), 8 FROM medical_records
UNION ALL SELECT 'prescriptions', count(*), 8 FROM prescriptions
UNION ALL SELECT 'audit_logs', count(*), 6 FROM audit_logs
