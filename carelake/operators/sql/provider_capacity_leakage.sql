-- Per clinician: bookings, completed, lost and the lost share rounded half up to two decimals.
WITH b AS (
  SELECT p.provider_id, concat(p.first_name, ' ', p.last_name) AS provider_name, p.specialty,
         count(a.appointment_id) AS total_visit,
         CAST(count(*) FILTER (WHERE a.status = 'completed') AS BIGINT) AS completed_visit,
         CAST(count(*) FILTER (WHERE a.status IN ('canceled', 'no_show')) AS BIGINT) AS lost_visit
  FROM providers p LEFT JOIN appointments a ON p.provider_id = a.provider_id
  GROUP BY p.provider_id, p.first_name, p.last_name, p.specialty
)
SELECT *, CASE WHEN total_visit = 0 THEN NULL
               ELSE ((20000 * lost_visit + total_visit) // (2 * total_visit)) / 100.0 END::DOUBLE AS leakage_rate
FROM b
