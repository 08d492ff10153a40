-- Child rows whose non-NULL reference matches no parent key.
WITH refs AS (
  SELECT 'appointments' AS t, 'patient_id' AS c, appointment_id AS key, patient_id AS ref,
         patient_id IN (SELECT patient_id FROM patients WHERE patient_id IS NOT NULL) AS ok
  FROM appointments WHERE patient_id IS NOT NULL
  UNION ALL
  SELECT 'appointments', 'provider_id', appointment_id, provider_id,
         provider_id IN (SELECT provider_id FROM providers WHERE provider_id IS NOT NULL)
  FROM appointments WHERE provider_id IS NOT NULL
  UNION ALL
  SELECT 'medical_records', 'patient_id', record_id, patient_id,
         patient_id IN (SELECT patient_id FROM patients WHERE patient_id IS NOT NULL)
  FROM medical_records WHERE patient_id IS NOT NULL
  UNION ALL
  SELECT 'medical_records', 'provider_id', record_id, provider_id,
         provider_id IN (SELECT provider_id FROM providers WHERE provider_id IS NOT NULL)
  FROM medical_records WHERE provider_id IS NOT NULL
  UNION ALL
  SELECT 'prescriptions', 'record_id', prescription_id, record_id,
         record_id IN (SELECT record_id FROM medical_records WHERE record_id IS NOT NULL)
  FROM prescriptions WHERE record_id IS NOT NULL
  UNION ALL
  SELECT 'prescriptions', 'patient_id', prescription_id, patient_id,
         patient_id IN (SELECT patient_id FROM patients WHERE patient_id IS NOT NULL)
  FROM prescriptions WHERE patient_id IS NOT NULL
)
SELECT DISTINCT t AS table_name, 'orphan' AS rule, c AS column_name, key AS row_key, CAST(ref AS VARCHAR) AS value
FROM refs WHERE NOT ok
