-- Strings longer than their declared length, trailing spaces not counted.
SELECT DISTINCT 'patients' AS table_name, 'too_long' AS rule, 'first_name' AS column_name, patient_id AS row_key, first_name AS value
FROM patients WHERE length(rtrim(first_name, ' ')) > 50
UNION ALL
SELECT DISTINCT 'patients' AS table_name, 'too_long' AS rule, 'last_name' AS column_name, patient_id AS row_key, last_name AS value
FROM patients WHERE length(rtrim(last_name, ' ')) > 50
UNION ALL
SELECT DISTINCT 'patients' AS table_name, 'too_long' AS rule, 'gender' AS column_name, patient_id AS row_key, gender AS value
FROM patients WHERE length(rtrim(gender, ' ')) > 15
UNION ALL
SELECT DISTINCT 'patients' AS table_name, 'too_long' AS rule, 'email' AS column_name, patient_id AS row_key, email AS value
FROM patients WHERE length(rtrim(email, ' ')) > 100
UNION ALL
SELECT DISTINCT 'patients' AS table_name, 'too_long' AS rule, 'blood_type' AS column_name, patient_id AS row_key, blood_type AS value
FROM patients WHERE length(rtrim(blood_type, ' ')) > 5
UNION ALL
SELECT DISTINCT 'providers' AS table_name, 'too_long' AS rule, 'first_name' AS column_name, provider_id AS row_key, first_name AS value
FROM providers WHERE length(rtrim(first_name, ' ')) > 50
UNION ALL
SELECT DISTINCT 'providers' AS table_name, 'too_long' AS rule, 'last_name' AS column_name, provider_id AS row_key, last_name AS value
FROM providers WHERE length(rtrim(last_name, ' ')) > 50
UNION ALL
SELECT DISTINCT 'providers' AS table_name, 'too_long' AS rule, 'specialty' AS column_name, provider_id AS row_key, specialty AS value
FROM providers WHERE length(rtrim(specialty, ' ')) > 100
UNION ALL
SELECT DISTINCT 'providers' AS table_name, 'too_long' AS rule, 'license_number' AS column_name, provider_id AS row_key, license_number AS value
FROM providers WHERE length(rtrim(license_number, ' ')) > 50
UNION ALL
SELECT DISTINCT 'medical_records' AS table_name, 'too_long' AS rule, 'diagnosis_code' AS column_name, record_id AS row_key, diagnosis_code AS value
FROM medical_records WHERE length(rtrim(diagnosis_code, ' ')) > 10
UNION ALL
SELECT DISTINCT 'medical_records' AS table_name, 'too_long' AS rule, 'diagnosis_description' AS column_name, record_id AS row_key, diagnosis_description AS value
FROM medical_records WHERE length(rtrim(diagnosis_description, ' ')) > 255
UNION ALL
SELECT DISTINCT 'prescriptions' AS table_name, 'too_long' AS rule, 'medication_name' AS column_name, prescription_id AS row_key, medication_name AS value
FROM prescriptions WHERE length(rtrim(medication_name, ' ')) > 150
UNION ALL
SELECT DISTINCT 'prescriptions' AS table_name, 'too_long' AS rule, 'dosage' AS column_name, prescription_id AS row_key, dosage AS value
FROM prescriptions WHERE length(rtrim(dosage, ' ')) > 50
UNION ALL
SELECT DISTINCT 'prescriptions' AS table_name, 'too_long' AS rule, 'frequency' AS column_name, prescription_id AS row_key, frequency AS value
FROM prescriptions WHERE length(rtrim(frequency, ' ')) > 100
UNION ALL
SELECT DISTINCT 'audit_logs' AS table_name, 'too_long' AS rule, 'user_id' AS column_name, log_id AS row_key, user_id AS value
FROM audit_logs WHERE length(rtrim(user_id, ' ')) > 50
UNION ALL
SELECT DISTINCT 'audit_logs' AS table_name, 'too_long' AS rule, 'action' AS column_name, log_id AS row_key, action AS value
FROM audit_logs WHERE length(rtrim(action, ' ')) > 50
UNION ALL
SELECT DISTINCT 'audit_logs' AS table_name, 'too_long' AS rule, 'table_name' AS column_name, log_id AS row_key, table_name AS value
FROM audit_logs WHERE length(rtrim(table_name, ' ')) > 50
