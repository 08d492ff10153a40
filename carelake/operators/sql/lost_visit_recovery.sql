WITH booked AS (
  SELECT DISTINCT a.appointment_id, a.patient_id, a.provider_id, a.appointment_date, a.status, lower(trim(p.specialty)) AS field
  FROM appointments a JOIN providers p USING (provider_id)
  WHERE p.specialty IS NOT NULL AND a.patient_id IS NOT NULL AND a.appointment_date < TIMESTAMP '2025-07-01'
), matched AS (
  SELECT l.appointment_id, l.patient_id, l.provider_id, l.appointment_date,
         min(struct_pack(at := c.appointment_date, id := c.appointment_id)) FILTER (c.appointment_id IS NOT NULL) AS later
  FROM booked l LEFT JOIN booked c
    ON c.status = 'completed' AND c.patient_id = l.patient_id AND c.field = l.field AND c.appointment_date > l.appointment_date
  WHERE l.status IN ('canceled', 'no_show')
  GROUP BY ALL
)
SELECT appointment_id, patient_id, provider_id, appointment_date, later.id, later.at::DATE - appointment_date::DATE FROM matched
