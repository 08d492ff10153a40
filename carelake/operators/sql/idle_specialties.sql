-- Specialties with fewer than 5 completed visits, those with none included.
SELECT p.specialty, count(a.appointment_id) AS total_visit
FROM providers p
LEFT JOIN (SELECT * FROM appointments WHERE status = 'completed') a ON a.provider_id = p.provider_id
GROUP BY p.specialty
HAVING count(a.appointment_id) < 5
