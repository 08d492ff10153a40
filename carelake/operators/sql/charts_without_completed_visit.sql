-- Charts with no completed booking of the same patient and provider on the chart's date.
WITH c AS (SELECT DISTINCT record_id, patient_id, provider_id, visit_date FROM medical_records),
m AS (
  SELECT c.record_id, a.status FROM c JOIN appointments a
    ON a.patient_id = c.patient_id AND a.provider_id = c.provider_id
   AND CAST(a.appointment_date AS DATE) = c.visit_date
)
SELECT c.record_id, c.patient_id, c.provider_id, c.visit_date,
       coalesce((SELECT list_sort(list_distinct(list(m.status))) FROM m WHERE m.record_id = c.record_id),
                []::VARCHAR[]) AS booking_statuses
FROM c
WHERE NOT EXISTS (SELECT 1 FROM m WHERE m.record_id = c.record_id AND m.status = 'completed')
