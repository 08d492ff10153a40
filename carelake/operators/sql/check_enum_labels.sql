-- Booking statuses and chart types outside their declared labels.
SELECT DISTINCT 'appointments' AS table_name, 'unknown_label' AS rule, 'status' AS column_name,
       appointment_id AS row_key, status AS value
FROM appointments
WHERE status IS NOT NULL AND status NOT IN ('scheduled', 'completed', 'canceled', 'no_show')
UNION ALL
SELECT DISTINCT 'medical_records', 'unknown_label', 'type_of_record', record_id, type_of_record
FROM medical_records
WHERE type_of_record IS NOT NULL AND type_of_record NOT IN ('visit_note', 'lab_result', 'imaging', 'vaccination')
