"""Bookings that can still be saved: released slots, clinicians who left, lost visits made up for later."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.dates import timestamp_lit
from ..functions.ordering import last_seen, range_ordered, running
from ..schema import COMPLETED, LOST_STATUSES
from ..session import checkpoint_root


def free_slots(appointments: DataFrame, as_of) -> DataFrame:
    """provider_id and free_slot of every slot from ``as_of`` on whose bookings are all canceled."""
    rows = appointments.where(F.col("provider_id").isNotNull() & (F.col("appointment_date") >= timestamp_lit(as_of)))
    return (
        rows.groupBy("provider_id", F.col("appointment_date").alias("free_slot"))
        .agg(F.bool_and(F.coalesce(F.col("status") == "canceled", F.lit(False))).alias("free"))
        .where("free").drop("free")
    )


def offer_released_slots(appointments: DataFrame, as_of) -> DataFrame:
    """Offer each free slot to the clinician's earliest scheduled patient after it who has no earlier offer.

    Slots are served in time order. Number a clinician's candidates and slots by
    time: slot k gets candidate k plus the greatest lead so far, where a slot's
    lead is the number of the first candidate after it, less its own number. So
    one running maximum replaces the loop over slots. It is carried over range
    partitions, and a clinician with very many bookings is split like any other.
    """
    checkpoint_root(appointments.sparkSession)
    waiting = (
        appointments.where((F.col("status") == "scheduled") & F.col("provider_id").isNotNull() & F.col("patient_id").isNotNull()
                           & (F.col("appointment_date") > timestamp_lit(as_of)))
        .select("provider_id", F.col("appointment_date").alias("at"), F.lit(0).alias("free"), "appointment_id", "patient_id")
        .dropDuplicates(["appointment_id"])
    )
    slots = free_slots(appointments, as_of).select(
        "provider_id", F.col("free_slot").alias("at"), F.lit(1).alias("free"),
        F.lit(None).cast("long").alias("appointment_id"), F.lit(None).cast("long").alias("patient_id"))
    order = [F.asc(c) for c in ("provider_id", "at", "free", "appointment_id")]
    n = int(appointments.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # At equal times candidates come first: only later ones may take a slot.
    ordered = range_ordered(waiting.unionByName(slots), order, n).checkpoint(eager=True)
    is_free = F.col("free") == 1
    numbered = running(ordered, {"candidate_no": (F.sum, 1 - F.col("free")), "slot_no": (F.sum, F.col("free"))})
    lead = F.when(is_free, F.struct("provider_id", (F.col("candidate_no") + 1 - F.col("slot_no")).alias("lead")))
    led = running(numbered.checkpoint(eager=True), {"most": (F.max, lead)})
    offers = led.where(is_free).select(
        "provider_id", F.col("at").alias("free_slot"), (F.col("slot_no") + F.col("most.lead")).alias("candidate_no"))
    candidates = numbered.where(~is_free).select(
        "provider_id", "candidate_no", "appointment_id", "patient_id", F.col("at").alias("current_slot"))
    return offers.join(candidates, ["provider_id", "candidate_no"], "left").drop("candidate_no")


def _specialties(providers: DataFrame) -> DataFrame:
    """provider_id, is_active and field, the specialty compared loosely; clinicians without one are left out."""
    return providers.where("provider_id is not null and specialty is not null").select(
        "provider_id", "is_active", F.lower(F.trim("specialty")).alias("field"))


def reassign_inactive_provider_bookings(appointments: DataFrame, providers: DataFrame, as_of) -> DataFrame:
    """Find a free colleague for each upcoming booking with a clinician who no longer practises.

    Within a specialty and slot, bookings and free colleagues are numbered and
    matched by number, so each colleague takes at most one. Both lists are at
    most as long as a specialty has clinicians and bookings at one moment.
    """
    upcoming = appointments.where(F.col("appointment_date") >= timestamp_lit(as_of))
    gone = providers.where(~F.col("is_active")).select("provider_id")
    field = _specialties(providers)
    slot = ["field", "appointment_date"]
    moving = (
        upcoming.where("status = 'scheduled'").join(gone, "provider_id", "left_semi").dropDuplicates(["appointment_id"])
        .join(field.select("provider_id", "field"), "provider_id", "left")
        .withColumn("number", F.row_number().over(Window.partitionBy(*slot).orderBy("appointment_id")))
    )
    busy = upcoming.where("status is null or status != 'canceled'").select(F.col("provider_id").alias("new_provider_id"), "appointment_date")
    free = (
        moving.select(*slot).distinct()
        .join(field.where("is_active").select("field", F.col("provider_id").alias("new_provider_id")), "field")
        .join(busy, ["new_provider_id", "appointment_date"], "left_anti")
        .withColumn("number", F.row_number().over(Window.partitionBy(*slot).orderBy("new_provider_id")))
    )
    return moving.join(free, [*slot, "number"], "left").select(
        "appointment_id", "patient_id", "appointment_date", F.col("provider_id").alias("old_provider_id"),
        F.col("new_provider_id").isNotNull().alias("moved"), "new_provider_id")


def lost_visit_recovery(appointments: DataFrame, providers: DataFrame, as_of) -> DataFrame:
    """For each lost visit, the patient's next completed one in the same specialty, and how soon it came.

    All visits are put in one order by patient and specialty, latest first. The
    next completed visit is then the last one seen, which is carried over range
    partitions, so a patient with very many bookings is split like any other.
    """
    checkpoint_root(appointments.sparkSession)
    past = appointments.where(
        (F.col("appointment_date") < timestamp_lit(as_of)) & F.col("patient_id").isNotNull()
        & F.col("status").isin(COMPLETED, *LOST_STATUSES)).dropDuplicates(["appointment_id"])
    visits = past.join(_specialties(providers).drop("is_active"), "provider_id").select(
        "appointment_id", "patient_id", "provider_id", "appointment_date", "field", (F.col("status") == COMPLETED).alias("completed"))
    # At equal times lost visits come first, because only a later one makes up for them; of equal completed ones the smallest id is seen last.
    order = [F.asc("patient_id"), F.asc("field"), F.desc("appointment_date"), F.asc("completed"), F.desc("appointment_id")]
    n = int(appointments.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = range_ordered(visits, order, n).checkpoint(eager=True)
    seen = running(ordered, {"next": last_seen(["patient_id", "field"], F.col("completed"), "appointment_id", "appointment_date")})
    same = (F.col("next.patient_id") == F.col("patient_id")) & (F.col("next.field") == F.col("field"))
    return seen.where("not completed").select(
        "appointment_id", "patient_id", "provider_id", "appointment_date", F.when(same, F.col("next.appointment_id")).alias("recovered_by"),
        F.when(same, F.datediff("next.appointment_date", "appointment_date")).alias("days_to_recovery"))
