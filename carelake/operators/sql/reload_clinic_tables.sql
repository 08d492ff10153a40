-- Rows of each table, copies included.
SELECT 'patients' AS table_name, count(*) AS rows FROM patients
UNION ALL SELECT 'providers', count(*) FROM providers
UNION ALL SELECT 'appointments', count(*) FROM appointments
UNION ALL SELECT 'medical_records', count(*) FROM medical_records
UNION ALL SELECT 'prescriptions', count(*) FROM prescriptions
UNION ALL SELECT 'audit_logs', count(*) FROM audit_logs
