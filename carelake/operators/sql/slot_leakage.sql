-- Bookings, completed and lost visits and the lost share per ISO weekday and hour of the slot.
WITH b AS (
  SELECT isodow(appointment_date) AS iso_weekday, hour(appointment_date) AS slot_hour, count(*) AS total_visit,
         count(*) FILTER (WHERE status = 'completed') AS completed_visit,
         count(*) FILTER (WHERE status IN ('canceled', 'no_show')) AS lost_visit
  FROM appointments WHERE appointment_date IS NOT NULL GROUP BY 1, 2
)
SELECT *, ((20000 * lost_visit + total_visit) // (2 * total_visit)) / 100.0::DOUBLE AS leakage_rate FROM b
