-- Bookings, completed and lost visits per patient age bracket as of 2025-07-01.
WITH p AS (
  SELECT patient_id,
         CASE WHEN date_of_birth IS NULL THEN 'unknown'
              ELSE (CASE WHEN y < 18 THEN '0-17' WHEN y < 35 THEN '18-34' WHEN y < 50 THEN '35-49'
                         WHEN y < 65 THEN '50-64' ELSE '65+' END) END AS age_band
  FROM (SELECT patient_id, date_of_birth,
               date_part('year', age(TIMESTAMP '2025-07-01', CAST(date_of_birth AS TIMESTAMP))) AS y
        FROM patients)
)
SELECT p.age_band, count(*) AS total_visit,
       count(*) FILTER (WHERE a.status = 'completed') AS completed_visit,
       count(*) FILTER (WHERE a.status IN ('canceled', 'no_show')) AS lost_visit
FROM p JOIN appointments a ON p.patient_id = a.patient_id
GROUP BY p.age_band
