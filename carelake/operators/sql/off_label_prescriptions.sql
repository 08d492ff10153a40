-- Orders whose normalised drug differs from the most-ordered drug of their chart's normalised code.
WITH charts AS (
  SELECT DISTINCT record_id, upper(trim(diagnosis_code)) AS code FROM medical_records
  WHERE record_id IS NOT NULL AND diagnosis_code IS NOT NULL
),
m AS (
  SELECT pr.prescription_id, pr.record_id, pr.medication_name, lower(trim(pr.medication_name)) AS drug, c.code
  FROM prescriptions pr JOIN charts c ON pr.record_id = c.record_id
  WHERE pr.medication_name IS NOT NULL
),
tally AS (SELECT code, drug, count(DISTINCT prescription_id) AS n FROM m GROUP BY code, drug),
usual AS (
  SELECT code, drug AS expected FROM (
    SELECT code, drug, row_number() OVER (PARTITION BY code ORDER BY n DESC, drug ASC) AS r FROM tally
  ) WHERE r = 1
)
SELECT DISTINCT m.prescription_id, m.record_id, m.code AS diagnosis_code, m.medication_name,
       u.expected AS expected_medication
FROM m JOIN usual u ON m.code = u.code
WHERE m.drug <> u.expected
