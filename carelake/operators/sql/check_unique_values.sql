-- Rows whose e-mail or licence number is also held by a row with another key.
WITH v AS (
  SELECT DISTINCT 'patients' AS t, 'email' AS c, patient_id AS key, email AS val FROM patients
  WHERE email IS NOT NULL AND patient_id IS NOT NULL
  UNION ALL
  SELECT DISTINCT 'providers', 'license_number', provider_id, license_number FROM providers
  WHERE license_number IS NOT NULL AND provider_id IS NOT NULL
),
shared AS (SELECT t, val FROM v GROUP BY t, val HAVING count(DISTINCT key) >= 2)
SELECT DISTINCT v.t AS table_name, 'repeated_value' AS rule, v.c AS column_name, v.key AS row_key, v.val AS value
FROM v JOIN shared s ON v.t = s.t AND v.val = s.val
