-- Monthly lost share per clinician with the mean of the previous three calendar months.
WITH m AS (
  SELECT a.provider_id, CAST(date_trunc('month', a.appointment_date) AS DATE) AS month, count(*) AS total_visit,
         count(*) FILTER (WHERE a.status IN ('canceled', 'no_show')) AS lost_visit
  FROM appointments a
  WHERE a.provider_id IS NOT NULL AND a.appointment_date IS NOT NULL
  GROUP BY 1, 2
),
r AS (
  SELECT m.*, p.specialty,
         (20000 * lost_visit + total_visit) // (2 * total_visit) AS cents, cents / 100.0 AS rate
  FROM m JOIN providers p ON m.provider_id = p.provider_id
),
t AS (
  SELECT *, (2 * sum(cents) OVER w + count(*) OVER w) // (2 * nullif(count(*) OVER w, 0)) / 100.0 AS tr
  FROM r
  WINDOW w AS (PARTITION BY provider_id ORDER BY year(month) * 12 + month(month) RANGE BETWEEN 3 PRECEDING AND 1 PRECEDING)
)
SELECT provider_id, specialty, month, total_visit, lost_visit, rate::DOUBLE AS leakage_rate,
       round(tr, 2)::DOUBLE AS trailing_rate, round(rate - round(tr, 2), 2)::DOUBLE AS change
FROM t
