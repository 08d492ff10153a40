"""Physical layouts for the three access paths the source indexes declare.

* bookings by (patient_id, appointment_date)
* charts by (patient_id, diagnosis_code)
* audit rows by (accessed_at, table_name), in one folder per access date

Rows are range partitioned and sorted on the path's columns before writing,
so each file covers a narrow key range and Parquet's per-row-group min/max
statistics let a filter on one patient skip almost every file. The table's
primary key ends the ordering, so even a patient holding a third of all rows
with a single diagnosis is split across many tasks and files. Audit folders
per date let a filter on a day read one folder (partition pruning). NULL keys
sort first and stay in their own range; a NULL date lands in Spark's default
partition folder. Nothing is dropped or changed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .. import schema as S
from .runs import write_table
from .tables import conform, table_path

CLUSTER_KEYS: dict[str, tuple[str, ...]] = {
    "appointments": ("patient_id", "appointment_date"),
    "medical_records": ("patient_id", "diagnosis_code"),
    "audit_logs": ("accessed_at", "table_name"),
}
DATE_FOLDER = {"audit_logs": ("access_date", "accessed_at")}


def write_clustered(df: DataFrame, root: str, name: str, max_records_per_file: int = 5_000_000) -> str:
    """Write ``df`` as table ``name`` under ``root`` in its clustered layout, in a
    new folder; returns that folder."""
    keys = [F.asc_nulls_first(k) for k in (*CLUSTER_KEYS[name], S.PRIMARY_KEYS[name])]
    data = conform(df, name)
    writer_cols = []
    if name in DATE_FOLDER:
        folder, source = DATE_FOLDER[name]
        data = data.withColumn(folder, F.to_date(source))
        keys = [F.asc_nulls_first(folder), *keys]
        writer_cols = [folder]
    laid = data.repartitionByRange(*keys).sortWithinPartitions(*keys)
    return write_table(laid, table_path(root, name), partition_by=writer_cols,
                          max_records_per_file=max_records_per_file)


def read_clustered(spark, root: str, name: str) -> DataFrame:
    """Read a clustered table back with its declared columns (folder columns dropped)."""
    df = spark.read.parquet(table_path(root, name))
    return df.select(*[F.col(f.name).cast(f.dataType) for f in S.schema_of(name).fields])
