"""Declared shape of the six clinic tables, as data.

Every field is nullable: Parquet files cannot promise non-null columns, so key
presence and uniqueness are checked by jobs (see ``operators.integrity``)
instead of by the schema. Keys are 64-bit so they never overflow at scale.
Times are ``TimestampNTZType``: the extracts carry clinic wall-clock time with
no zone, and keeping that type means no session time zone can shift them.
"""

from __future__ import annotations

from pyspark.sql import types as T

_L, _S, _D, _TS, _I, _B = (
    T.LongType(),
    T.StringType(),
    T.DateType(),
    T.TimestampNTZType(),
    T.IntegerType(),
    T.BooleanType(),
)


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


PATIENTS = _struct(
    ("patient_id", _L),
    ("first_name", _S),
    ("last_name", _S),
    ("date_of_birth", _D),
    ("gender", _S),
    ("email", _S),
    ("blood_type", _S),
    ("created_at", _TS),
)

PROVIDERS = _struct(
    ("provider_id", _L),
    ("first_name", _S),
    ("last_name", _S),
    ("specialty", _S),
    ("license_number", _S),
    ("is_active", _B),
)

APPOINTMENTS = _struct(
    ("appointment_id", _L),
    ("patient_id", _L),
    ("provider_id", _L),
    ("appointment_date", _TS),
    ("status", _S),
    ("reason_for_visit", _S),
)

MEDICAL_RECORDS = _struct(
    ("record_id", _L),
    ("patient_id", _L),
    ("provider_id", _L),
    ("visit_date", _D),
    ("type_of_record", _S),
    ("diagnosis_code", _S),
    ("diagnosis_description", _S),
    ("clinical_notes", _S),
)

PRESCRIPTIONS = _struct(
    ("prescription_id", _L),
    ("record_id", _L),
    ("patient_id", _L),
    ("medication_name", _S),
    ("dosage", _S),
    ("frequency", _S),
    ("start_date", _D),
    ("refills_allowed", _I),
)

AUDIT_LOGS = _struct(
    ("log_id", _L),
    ("user_id", _S),
    ("action", _S),
    ("table_name", _S),
    ("record_id", _L),
    ("accessed_at", _TS),
)

# Which clinician uses which account; delivered beside the six clinic tables.
PROVIDER_ACCOUNTS = _struct(("link_id", _L), ("user_id", _S), ("provider_id", _L))

# Parents before children: the order in which tables are loaded.
SCHEMAS: dict[str, T.StructType] = {
    "patients": PATIENTS,
    "providers": PROVIDERS,
    "appointments": APPOINTMENTS,
    "medical_records": MEDICAL_RECORDS,
    "prescriptions": PRESCRIPTIONS,
    "audit_logs": AUDIT_LOGS,
}

TABLE_NAMES: tuple[str, ...] = tuple(SCHEMAS)

PRIMARY_KEYS: dict[str, str] = {
    "patients": "patient_id",
    "providers": "provider_id",
    "appointments": "appointment_id",
    "medical_records": "record_id",
    "prescriptions": "prescription_id",
    "audit_logs": "log_id",
}

# Declared foreign keys: (child table, child column, parent table, parent key, on parent delete).
FOREIGN_KEYS: tuple[tuple[str, str, str, str, str], ...] = (
    ("appointments", "patient_id", "patients", "patient_id", "restrict"),
    ("appointments", "provider_id", "providers", "provider_id", "restrict"),
    ("medical_records", "patient_id", "patients", "patient_id", "cascade"),
    ("medical_records", "provider_id", "providers", "provider_id", "restrict"),
    ("prescriptions", "record_id", "medical_records", "record_id", "cascade"),
    ("prescriptions", "patient_id", "patients", "patient_id", "cascade"),
)

# Columns declared unique besides the primary keys.
UNIQUE_COLUMNS: tuple[tuple[str, str], ...] = (
    ("patients", "email"),
    ("providers", "license_number"),
)

# The two enumerated types of the source schema.
APPOINTMENT_STATUSES = ("scheduled", "completed", "canceled", "no_show")
RECORD_TYPES = ("visit_note", "lab_result", "imaging", "vaccination")
ENUM_COLUMNS: tuple[tuple[str, str, tuple[str, ...]], ...] = (
    ("appointments", "status", APPOINTMENT_STATUSES),
    ("medical_records", "type_of_record", RECORD_TYPES),
)

# Declared VARCHAR lengths, in characters.
TEXT_LIMITS: dict[str, dict[str, int]] = {
    "patients": {"first_name": 50, "last_name": 50, "gender": 15, "email": 100, "blood_type": 5},
    "providers": {"first_name": 50, "last_name": 50, "specialty": 100, "license_number": 50},
    "medical_records": {"diagnosis_code": 10, "diagnosis_description": 255},
    "prescriptions": {"medication_name": 150, "dosage": 50, "frequency": 100},
    "audit_logs": {"user_id": 50, "action": 50, "table_name": 50},
}

# Column defaults of the source schema; "now" stands for the load moment.
NOW = object()
DEFAULTS: dict[str, dict[str, object]] = {
    "patients": {"created_at": NOW},
    "providers": {"is_active": True},
    "appointments": {"status": "scheduled"},
    "prescriptions": {"refills_allowed": 0},
    "audit_logs": {"accessed_at": NOW},
}

# Booking outcomes as the reports count them.
COMPLETED = "completed"
LOST_STATUSES = ("canceled", "no_show")


def schema_of(name: str) -> T.StructType:
    """Declared schema of a table; an unknown name is an error."""
    if name == "provider_accounts":
        return PROVIDER_ACCOUNTS
    try:
        return SCHEMAS[name]
    except KeyError:
        raise ValueError(f"unknown clinic table {name!r}; expected one of {', '.join(TABLE_NAMES)}") from None
