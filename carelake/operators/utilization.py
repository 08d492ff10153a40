"""Risk that a patient will soon need many visits.

A high utilizer has more than ``MANY_CHARTS`` distinct charts within
``WINDOW_DAYS`` days. The model learns from the window that ends at ``as_of``:
who turned out to be a high utilizer in it, given the charts and bookings of the
two windows before. The same counts, taken one window later, then give each
patient's risk for the window that begins at ``as_of``. Nothing dated at or
after ``as_of`` is read.

A young clinic's histories grow from window to window, which alone would raise
every risk. So all log odds are moved by one amount that makes the mean risk
equal to the share of high utilizers in the latest window.

Counts are small whole numbers, so patients with equal ones are put together
before training. That table has at most (``TOP_COUNT`` + 1) ** 4 kinds of
patients, twice for the two outcomes, however many patients there are.

Defined results: repeated rows change nothing; patients without charts and
bookings get the risk of patients with none; where the latest window holds only
high utilizers or none, everybody gets that share.
"""

from __future__ import annotations

import datetime as dt

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.dates import date_lit
from ..session import checkpoint_root

WINDOW_DAYS = 180
MANY_CHARTS = 3
# Counts above this say no more about the future, and would only multiply the kinds of patients.
TOP_COUNT = 15
COUNTS = ("recent_charts", "earlier_charts", "recent_bookings", "earlier_bookings")


def _per_window(events: DataFrame, key: str, day: str, end: dt.date, name: str) -> DataFrame:
    """Distinct events per patient in the last three windows before ``end``: name_0 (the latest) to name_2."""
    edges = [date_lit(end - dt.timedelta(days=n * WINDOW_DAYS)) for n in range(4)]
    at = F.col(day)
    inside = {f"{name}_{n}": ((at >= edges[n + 1]) & (at < edges[n])).cast("int") for n in range(3)}
    return (
        events.where(F.col("patient_id").isNotNull() & F.col(key).isNotNull() & (at >= edges[3]) & (at < edges[0]))
        .groupBy("patient_id", key).agg(*(F.max(c).alias(n) for n, c in inside.items()))
        .groupBy("patient_id").agg(*(F.sum(n).alias(n) for n in inside))
    )


def visits_per_window(patients: DataFrame, appointments: DataFrame, medical_records: DataFrame, end: dt.date) -> DataFrame:
    """One row per patient: patient_id, charts_0 to charts_2 and bookings_0 to bookings_2."""
    people = patients.where(F.col("patient_id").isNotNull()).select("patient_id").distinct()
    charts = _per_window(medical_records, "record_id", "visit_date", end, "charts")
    bookings = _per_window(appointments, "appointment_id", "appointment_date", end, "bookings")
    return people.join(charts, "patient_id", "left").join(bookings, "patient_id", "left").na.fill(0)


def _history(visits: DataFrame, latest: int) -> DataFrame:
    """``visits`` with the ``COUNTS`` of the window numbered ``latest`` and the one before it."""
    sources = [f"{kind}_{latest + n}" for kind in ("charts", "bookings") for n in (0, 1)]
    return visits.withColumns({c: F.least(F.col(s), F.lit(TOP_COUNT)) for c, s in zip(COUNTS, sources)})


def _alike(rows: DataFrame, *keys: str) -> DataFrame:
    """How many patients share each combination; small, so one partition holds it."""
    return rows.groupBy(*COUNTS, *keys).agg(F.count(F.lit(1)).cast("double").alias("alike")).repartition(1)


def _with_features(rows: DataFrame) -> DataFrame:
    """Each count's logarithm, which tells few visits apart, and the part of it above the bar."""
    logs = {f"{c}_log": F.log1p(F.col(c)) for c in COUNTS}
    many = {f"{c}_many": F.greatest(F.col(c) - MANY_CHARTS, F.lit(0)).cast("double") for c in COUNTS}
    shaped = logs | many
    return VectorAssembler(inputCols=list(shaped), outputCol="features").transform(rows.withColumns(shaped))


def level_shift(log_odds: np.ndarray, weights: np.ndarray, share: float) -> float:
    """What to add to all log odds so that the weighted mean probability is ``share``."""
    low, high = -50.0, 50.0
    for _ in range(60):
        middle = (low + high) / 2
        mean = np.average(1 / (1 + np.exp(-np.clip(log_odds + middle, -500, 500))), weights=weights)
        low, high = (middle, high) if mean < share else (low, middle)
    return (low + high) / 2


def high_utilizer_risk(patients: DataFrame, appointments: DataFrame, medical_records: DataFrame, as_of) -> DataFrame:
    """Each patient's probability of more than ``MANY_CHARTS`` charts in the window from ``as_of`` on: patient_id, risk."""
    checkpoint_root(patients.sparkSession)
    visits = visits_per_window(patients, appointments, medical_records, dt.date.fromisoformat(str(as_of)[:10])).checkpoint()
    high = (F.col("charts_0") > MANY_CHARTS).cast("double")
    share = visits.agg(F.avg(high).alias("share")).first()["share"]
    if share in (None, 0.0, 1.0):
        return visits.select("patient_id", F.lit(share or 0.0).alias("risk"))
    past = _alike(_history(visits, 1).withColumn("high", high), "high")
    model = LogisticRegression(labelCol="high", weightCol="alike", maxIter=100, tol=1e-9, regParam=1e-4).fit(_with_features(past))
    log_odds = vector_to_array("rawPrediction")[1]
    now = _history(visits, 0)
    kinds = model.transform(_with_features(_alike(now))).select(log_odds.alias("log_odds"), "alike").toPandas()
    shift = level_shift(kinds["log_odds"].to_numpy(), kinds["alike"].to_numpy(), share)
    return model.transform(_with_features(now)).select("patient_id", (1 / (1 + F.exp(-(log_odds + shift)))).alias("risk"))
