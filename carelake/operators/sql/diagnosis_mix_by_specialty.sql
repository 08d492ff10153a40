-- Share of each normalised diagnosis among each specialty's distinct charts.
WITH c AS (
  SELECT p.specialty, upper(trim(mr.diagnosis_code)) AS code, count(DISTINCT mr.record_id) AS charts
  FROM medical_records mr JOIN providers p ON mr.provider_id = p.provider_id
  WHERE mr.diagnosis_code IS NOT NULL
  GROUP BY 1, 2
)
SELECT specialty, code AS diagnosis_code, charts,
       charts / sum(charts) OVER (PARTITION BY specialty) AS share
FROM c
