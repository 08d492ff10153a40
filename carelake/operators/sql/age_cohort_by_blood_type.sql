-- Patients strictly past their 50th birthday on 2025-07-01, per blood type.
SELECT blood_type, count(*) AS total_patient
FROM patients
WHERE date_of_birth IS NOT NULL AND date_of_birth + INTERVAL 50 YEAR < DATE '2025-07-01'
GROUP BY blood_type
