-- One row per patient with distinct bookings, outcomes, charts, orders, diagnoses and last chart date.
WITH b AS (
  SELECT patient_id, count(*) AS bookings,
         count(*) FILTER (WHERE status = 'completed') AS completed,
         count(*) FILTER (WHERE status IN ('canceled', 'no_show')) AS lost
  FROM (SELECT DISTINCT patient_id, appointment_id, status FROM appointments) GROUP BY patient_id
),
c AS (
  SELECT patient_id, count(DISTINCT record_id) AS charts,
         count(DISTINCT upper(trim(diagnosis_code))) AS distinct_diagnoses, max(visit_date) AS last_visit
  FROM medical_records GROUP BY patient_id
),
o AS (SELECT patient_id, count(DISTINCT prescription_id) AS prescriptions FROM prescriptions GROUP BY patient_id)
SELECT p.patient_id, coalesce(b.bookings, 0) AS bookings, coalesce(b.completed, 0) AS completed,
       coalesce(b.lost, 0) AS lost, coalesce(c.charts, 0) AS charts, coalesce(o.prescriptions, 0) AS prescriptions,
       coalesce(c.distinct_diagnoses, 0) AS distinct_diagnoses, c.last_visit
FROM patients p
LEFT JOIN b ON p.patient_id = b.patient_id
LEFT JOIN c ON p.patient_id = c.patient_id
LEFT JOIN o ON p.patient_id = o.patient_id
