-- Per specialty and month: bookings, completed, lost and the lost share rounded half up to two decimals.
WITH b AS (
  SELECT p.specialty, CAST(date_trunc('month', a.appointment_date) AS DATE) AS month,
         count(*) AS total_visit,
         count(*) FILTER (WHERE a.status = 'completed') AS completed_visit,
         count(*) FILTER (WHERE a.status IN ('canceled', 'no_show')) AS lost_visit
  FROM appointments a JOIN providers p ON a.provider_id = p.provider_id
  WHERE a.appointment_date IS NOT NULL
  GROUP BY 1, 2
)
SELECT *, ((20000 * lost_visit + total_visit) // (2 * total_visit)) / 100.0::DOUBLE AS leakage_rate FROM b
