-- Distinct drugs with 'daily' in their directions (any case) and more than 2 refills.
SELECT DISTINCT medication_name
FROM prescriptions
WHERE lower(frequency) LIKE '%daily%' AND refills_allowed > 2
ORDER BY medication_name ASC NULLS LAST
