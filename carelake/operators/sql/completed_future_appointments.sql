-- Bookings marked completed at or after 2025-07-01 00:00.
SELECT DISTINCT appointment_id, patient_id, provider_id, appointment_date
FROM appointments
WHERE status = 'completed' AND appointment_date >= TIMESTAMP '2025-07-01 00:00:00'
