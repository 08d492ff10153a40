-- Patients strictly past their 50th birthday on 2025-07-01, per blood type and birth date.
SELECT count(*) AS total_patient, blood_type, date_of_birth,
       CAST(date_part('year', age(TIMESTAMP '2025-07-01', CAST(date_of_birth AS TIMESTAMP))) AS INTEGER) AS age
FROM patients
WHERE date_of_birth IS NOT NULL AND date_of_birth + INTERVAL 50 YEAR < DATE '2025-07-01'
GROUP BY blood_type, date_of_birth
