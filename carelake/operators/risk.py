"""Risk that an upcoming booking is canceled or missed.

A logistic regression (Spark MLlib, trained with distributed gradient
aggregation) on point-in-time features:

* the patient's smoothed share of lost visits among earlier outcomes, and how
  many outcomes that share rests on;
* the clinician's smoothed lost share;
* slot features (hour of day, weekend) and the patient's age and gender.

History features come only from bookings before a cut-off, so the model never
sees the outcome it predicts. Training uses the outcomes of the ``window_days``
before ``as_of`` with history cut at the window's start; scoring uses all
outcomes before ``as_of``. All features are grouped aggregates joined on their
key, never per-patient windows, so a patient or clinician with a huge
history costs one row per task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .. import schema as S
from ..functions.dates import completed_years, iso_weekday, ntz

OUTCOMES = (S.COMPLETED, *S.LOST_STATUSES)
FEATURES = (
    "patient_lost_share",
    "patient_history",
    "provider_lost_share",
    "slot_hour",
    "weekend_slot",
    "age_decades",
    "female",
)
# Pseudo-count pulling a short history towards the overall lost share.
PRIOR_WEIGHT = 3.0


def _as_datetime(value) -> dt.datetime:
    if isinstance(value, dt.datetime):
        return value
    if isinstance(value, dt.date):
        return dt.datetime(value.year, value.month, value.day)
    return dt.datetime.fromisoformat(str(value))


def distinct_bookings(appointments: DataFrame) -> DataFrame:
    """One row per appointment_id with a time and a patient."""
    return (
        appointments.where(
            F.col("appointment_id").isNotNull()
            & F.col("appointment_date").isNotNull()
            & F.col("patient_id").isNotNull()
        )
        .select("appointment_id", "patient_id", "provider_id", "appointment_date", "status")
        .dropDuplicates(["appointment_id"])
    )


def _history(bookings: DataFrame, key: str, cutoff: dt.datetime, prefix: str) -> DataFrame:
    past = bookings.where((F.col("appointment_date") < ntz(cutoff)) & F.col("status").isin(*OUTCOMES))
    return (
        past.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(
            F.count(F.lit(1)).alias(f"{prefix}_n"),
            F.count_if(F.col("status").isin(*S.LOST_STATUSES)).alias(f"{prefix}_lost"),
        )
    )


def feature_rows(candidates: DataFrame, bookings: DataFrame, patients: DataFrame, cutoff) -> DataFrame:
    """Model features for ``candidates`` using only outcomes before ``cutoff``."""
    cutoff = _as_datetime(cutoff)
    base_rate = (
        bookings.where((F.col("appointment_date") < ntz(cutoff)) & F.col("status").isin(*OUTCOMES))
        .agg(F.avg(F.col("status").isin(*S.LOST_STATUSES).cast("double")).alias("r"))
        .first()["r"]
    )
    prior = float(base_rate if base_rate is not None else 0.5)
    by_patient = _history(bookings, "patient_id", cutoff, "p")
    by_provider = _history(bookings, "provider_id", cutoff, "d")
    people = patients.where(F.col("patient_id").isNotNull()).select(
        "patient_id",
        (completed_years("date_of_birth", F.lit(cutoff.date())) / 10.0).alias("age_decades"),
        F.lower(F.trim("gender")).startswith("f").cast("double").alias("female"),
    )

    def share(lost: str, n: str):
        return (F.coalesce(F.col(lost), F.lit(0)) + F.lit(PRIOR_WEIGHT * prior)) / (
            F.coalesce(F.col(n), F.lit(0)) + F.lit(PRIOR_WEIGHT)
        )

    joined = (
        candidates.join(by_patient, "patient_id", "left")
        .join(by_provider, "provider_id", "left")
        .join(people, "patient_id", "left")
    )
    return joined.select(
        *candidates.columns,
        share("p_lost", "p_n").alias("patient_lost_share"),
        F.log1p(F.coalesce(F.col("p_n"), F.lit(0)).cast("double")).alias("patient_history"),
        share("d_lost", "d_n").alias("provider_lost_share"),
        F.hour("appointment_date").cast("double").alias("slot_hour"),
        iso_weekday("appointment_date").isin(6, 7).cast("double").alias("weekend_slot"),
        F.coalesce(F.col("age_decades"), F.lit(4.0)).alias("age_decades"),
        F.coalesce(F.col("female"), F.lit(0.5)).alias("female"),
    )


def _labelled(bookings: DataFrame, start: dt.datetime, end: dt.datetime) -> DataFrame:
    return bookings.where(
        (F.col("appointment_date") >= ntz(start))
        & (F.col("appointment_date") < ntz(end))
        & F.col("status").isin(*OUTCOMES)
    ).withColumn("lost", F.col("status").isin(*S.LOST_STATUSES).cast("double"))


def fit_risk_model(appointments: DataFrame, patients: DataFrame, as_of, window_days: int = 365) -> PipelineModel:
    """Train on the outcomes of the ``window_days`` before ``as_of``, history cut at the window start."""
    end = _as_datetime(as_of)
    start = end - dt.timedelta(days=window_days)
    bookings = distinct_bookings(appointments)
    train = feature_rows(_labelled(bookings, start, end), bookings, patients, start)
    estimator = Pipeline(stages=[
        VectorAssembler(inputCols=list(FEATURES), outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="lost", maxIter=100, regParam=0.001),
    ])
    return estimator.fit(train)


def score(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """Add ``no_show_risk``, the predicted probability of a lost visit."""
    return model.transform(rows).withColumn("no_show_risk", vector_to_array("probability")[1])


def no_show_risk_scores(appointments: DataFrame, patients: DataFrame, as_of, window_days: int = 365) -> DataFrame:
    """Risk score for every booking at or after ``as_of``, from history before it."""
    moment = _as_datetime(as_of)
    model = fit_risk_model(appointments, patients, moment, window_days)
    bookings = distinct_bookings(appointments)
    upcoming = bookings.where(F.col("appointment_date") >= ntz(moment))
    scored = score(model, feature_rows(upcoming, bookings, patients, moment))
    return scored.select(
        "appointment_id", "patient_id", "provider_id", "appointment_date", "status",
        *FEATURES, "no_show_risk",
    )


def holdout_auc(appointments: DataFrame, patients: DataFrame, as_of, holdout_days: int = 180,
                window_days: int = 365) -> float:
    """Area under the ROC curve on the last ``holdout_days`` of known outcomes before
    ``as_of``, for a model trained only on data before that hold-out window."""
    end = _as_datetime(as_of)
    cut = end - dt.timedelta(days=holdout_days)
    model = fit_risk_model(appointments, patients, cut, window_days)
    bookings = distinct_bookings(appointments)
    test = feature_rows(_labelled(bookings, cut, end), bookings, patients, cut)
    evaluator = BinaryClassificationEvaluator(labelCol="lost", rawPredictionCol="rawPrediction",
                                              metricName="areaUnderROC")
    return float(evaluator.evaluate(model.transform(test)))
