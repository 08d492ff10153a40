-- Each patient's bookings numbered in time order, with whole days since the previous one.
WITH d AS (SELECT DISTINCT appointment_id, patient_id, appointment_date, status FROM appointments
           WHERE appointment_date IS NOT NULL)
SELECT appointment_id, patient_id, appointment_date, status,
       CAST(row_number() OVER w AS INTEGER) AS visit_number,
       CAST(date_diff('day', CAST(lag(appointment_date) OVER w AS DATE), CAST(appointment_date AS DATE)) AS INTEGER)
         AS days_since_previous
FROM d
WINDOW w AS (PARTITION BY patient_id ORDER BY appointment_date, appointment_id)
