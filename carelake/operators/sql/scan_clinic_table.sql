-- Every stored audit row, copies included.
SELECT * FROM audit_logs
