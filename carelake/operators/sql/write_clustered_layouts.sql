-- Rows of each clustered table, copies included.
SELECT 'appointments' AS table_name, count(*) AS rows FROM appointments
UNION ALL SELECT 'medical_records', count(*) FROM medical_records
UNION ALL SELECT 'audit_logs', count(*) FROM audit_logs
