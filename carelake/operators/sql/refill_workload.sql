-- Per 'daily' drug: mean refills rounded half up to one decimal (integer arithmetic), order count.
SELECT medication_name,
       CASE WHEN count(refills_allowed) = 0 THEN NULL
            ELSE ((20 * sum(refills_allowed) + count(refills_allowed)) // (2 * count(refills_allowed))) / 10.0
       END::DOUBLE AS avg_refills,
       count(*) AS total_prescriptions
FROM prescriptions
WHERE lower(frequency) LIKE '%daily%'
GROUP BY medication_name
