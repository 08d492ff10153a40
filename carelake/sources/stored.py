"""Stored tables that take repeated, interrupted or replacing writes safely.

Plain Parquet folders have no transactions, and an overwrite deletes what was
there before the new data is complete. Every write here instead goes to a new,
uniquely named folder inside the table's location, and is then made visible by
appending one row to the table's commit log (``_commits``, ignored by Spark's
file readers because of the leading underscore). Readers follow the log:

* **Snapshot tables** (``write_snapshot`` / ``read_snapshot``): the newest
  committed folder is the table. Replacing a table, or merging rows into it,
  writes a complete new snapshot and commits it with one log row, so the
  change is all-or-nothing and an interrupted run leaves the previous
  snapshot in place.
* **Batch tables** (``append_batch`` / ``read_batches``): every committed
  batch id contributes its newest committed folder. A batch id that is
  already committed is skipped, so rerunning a load after a stop neither
  loses nor doubles rows; a replayed stream batch commits a new attempt that
  replaces the old one for readers. ``compact_batches`` folds the batches
  since the last compaction into one committed folder, so a table fed by
  thousands of small batches stays cheap to list and read.

Nothing is ever deleted: superseded and uncommitted folders stay on storage,
invisible to readers, until the owner of the location removes them.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

COMMITS = "_commits"
_LOG_SCHEMA = T.StructType([
    T.StructField("batch_id", T.LongType(), True),
    T.StructField("folder", T.StringType(), False),
    T.StructField("committed_at", T.TimestampNTZType(), False),
    T.StructField("folded", T.ArrayType(T.LongType()), True),
])


def _missing(err: Exception) -> bool:
    text = str(err)
    return "PATH_NOT_FOUND" in text or "Path does not exist" in text


def _log_or_none(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.schema(_LOG_SCHEMA).parquet(f"{path.rstrip('/')}/{COMMITS}")
    except Exception as err:
        if _missing(err):
            return None
        raise


def commit_log(spark: SparkSession, path: str) -> DataFrame:
    """All commit rows of the table at ``path`` (empty if it has none)."""
    log = _log_or_none(spark, path)
    return spark.createDataFrame([], _LOG_SCHEMA) if log is None else log


def _commit(spark: SparkSession, path: str, folder: str, batch_id: int | None,
            folded: Sequence[int] | None = None) -> None:
    # Commit times in UTC, so daylight-saving changes cannot reorder commits.
    now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    row = [(None if batch_id is None else int(batch_id), folder, now,
            None if folded is None else [int(b) for b in folded])]
    spark.createDataFrame(row, _LOG_SCHEMA).coalesce(1).write.mode("append").parquet(
        f"{path.rstrip('/')}/{COMMITS}"
    )


def _new_folder(prefix: str) -> str:
    stamp = dt.datetime.now().strftime("%Y%m%d%H%M%S%f")
    return f"{prefix}-{stamp}-{uuid.uuid4().hex[:8]}"


# Snapshot tables ----------------------------------------------------------------------------

def write_snapshot(df: DataFrame, path: str, partition_by: Sequence[str] = (),
                   max_records_per_file: int | None = None) -> str:
    """Write ``df`` as the new content of the table at ``path``; returns the snapshot folder."""
    path = path.rstrip("/")
    folder = _new_folder("snapshot")
    writer = df.write.mode("errorifexists")
    if max_records_per_file:
        writer = writer.option("maxRecordsPerFile", max_records_per_file)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(f"{path}/{folder}")
    _commit(df.sparkSession, path, folder, None)
    return f"{path}/{folder}"


def snapshot_folder(spark: SparkSession, path: str) -> str | None:
    """Folder of the newest committed snapshot of ``path``, or None if it has none."""
    key = path.rstrip("/")
    log = _log_or_none(spark, key)
    if log is None:
        return None
    row = (
        log.where(F.col("batch_id").isNull())
        .orderBy(F.desc("committed_at"), F.desc("folder")).select("folder").first()
    )
    return None if row is None else f"{key}/{row['folder']}"


def read_snapshot(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """The newest committed snapshot; empty (with ``schema``) if none was committed."""
    folder = snapshot_folder(spark, path)
    if folder is None:
        if schema is None:
            raise FileNotFoundError(f"no committed snapshot at {path}")
        return spark.createDataFrame([], schema)
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(folder)


def merge_by_key(delivered: DataFrame, path: str, key: str, schema: T.StructType) -> str:
    """Upsert ``delivered`` into the snapshot table at ``path`` by ``key``.

    A delivered row replaces the stored row with its key; new keys are added;
    copies within the delivery collapse to one row per key. Stored rows not
    delivered are kept. The merged table is committed as one new snapshot.
    """
    spark = delivered.sparkSession
    cols = [f.name for f in schema.fields]
    incoming = delivered.where(F.col(key).isNotNull()).select(*cols).dropDuplicates([key])
    stored = read_snapshot(spark, path, schema)
    merged = stored.join(incoming.select(key), key, "left_anti").select(*cols).unionByName(incoming)
    return write_snapshot(merged, path)


# Batch tables -------------------------------------------------------------------------------

class BatchParts:
    """The committed folders that make up a batch table: compacted folders, each
    with the exact batch ids folded into it, then the newest attempt of every
    other batch id."""

    def __init__(self, packs: list[tuple[frozenset[int], str]], batches: dict[int, str]):
        self.packs = packs
        self.batches = batches

    @property
    def folders(self) -> list[str]:
        return [folder for _, folder in self.packs] + [self.batches[b] for b in sorted(self.batches)]

    def has(self, batch_id: int) -> bool:
        return batch_id in self.batches or any(batch_id in ids for ids, _ in self.packs)


def batch_parts(spark: SparkSession, path: str, before: int | None = None) -> BatchParts:
    """Committed parts of the batch table at ``path``, limited to ids below ``before``."""
    log = _log_or_none(spark, path)
    if log is None:
        return BatchParts([], {})
    log = log.where(F.col("batch_id").isNotNull())
    if before is not None:
        log = log.where(F.col("batch_id") < before)
    # One row per commit: small metadata, ordered on the driver.
    rows = sorted(log.collect(), key=lambda r: (r["committed_at"], r["folder"]))
    base = path.rstrip("/")
    packs = [(frozenset(r["folded"]), f"{base}/{r['folder']}") for r in rows if r["folded"] is not None]
    covered = frozenset().union(*(ids for ids, _ in packs))
    latest = {r["batch_id"]: f"{base}/{r['folder']}" for r in rows
              if r["folded"] is None and r["batch_id"] not in covered}
    return BatchParts(packs, latest)


def committed_batches(spark: SparkSession, path: str) -> BatchParts:
    """The committed batches of the batch table at ``path``; use ``.has(batch_id)``."""
    return batch_parts(spark, path)


def write_batch(df: DataFrame, path: str, batch_id: int) -> str:
    """Write ``df`` as a new attempt of batch ``batch_id`` and commit it; returns the folder."""
    path = path.rstrip("/")
    folder = _new_folder(f"batch-{int(batch_id)}")
    df.write.mode("errorifexists").parquet(f"{path}/{folder}")
    _commit(df.sparkSession, path, folder, batch_id)
    return f"{path}/{folder}"


def append_batch(df: DataFrame, path: str, batch_id: int) -> bool:
    """Append ``df`` as batch ``batch_id`` unless that id is already committed.

    Returns False, writing nothing, for a committed id. Earlier batches are
    never touched.
    """
    if committed_batches(df.sparkSession, path).has(int(batch_id)):
        return False
    write_batch(df, path, batch_id)
    return True


def read_folders(spark: SparkSession, folders: Sequence[str], schema: T.StructType) -> DataFrame:
    if not folders:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*folders)


def read_batches(spark: SparkSession, path: str, schema: T.StructType, before: int | None = None) -> DataFrame:
    """Rows of all committed batches (or those with ids below ``before``), in ``schema``."""
    return read_folders(spark, batch_parts(spark, path, before).folders, schema)


def compact_batches(spark: SparkSession, path: str, schema: T.StructType, upto: int,
                    combine=None) -> str | None:
    """Fold the batches with ids up to ``upto`` that no earlier compaction took into one folder.

    ``combine`` may reduce the rows first (for example, summing per-batch
    counts). The exact ids folded are recorded, so a batch that arrives later
    under a smaller id is still taken. Folders of earlier compactions are not
    rewritten, and nothing is deleted. Returns the new folder, or None when
    there is nothing to fold.
    """
    batches = batch_parts(spark, path, before=upto + 1).batches
    if len(batches) < 2:
        return None
    rows = read_folders(spark, [batches[b] for b in sorted(batches)], schema)
    if combine is not None:
        rows = combine(rows)
    base = path.rstrip("/")
    folder = _new_folder(f"compact-{int(upto)}")
    rows.select(*[f.name for f in schema.fields]).write.mode("errorifexists").parquet(f"{base}/{folder}")
    _commit(spark, base, folder, max(batches), folded=sorted(batches))
    return f"{base}/{folder}"
