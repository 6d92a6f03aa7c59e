"""Analyses of a patient's stays next to each other: double bookings, readmissions, episodes, forecasts.

Patients differ widely in how often they are admitted. Comparisons between stays are therefore cut into
date ranges: stays meet on patient and range, so a very frequent patient spreads over many tasks, and a
task never holds all stays of anyone.
"""

from __future__ import annotations

import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardline.schema import UNKNOWN_ID

MONEY = "decimal(22,2)"
RANGE_DAYS = 30


def _range_of(day: Column, days: int = RANGE_DAYS) -> Column:
    """Number of the date range that holds the day."""
    return F.floor(F.unix_date(day) / days).cast("int")


def _known_patients(facts: DataFrame) -> DataFrame:
    return facts.where(F.col("patient_id") != UNKNOWN_ID)


def overlapping_stays(facts: DataFrame, range_days: int = RANGE_DAYS) -> DataFrame:
    """Pairs of admissions of one patient that cover a common day, with the first such day and their number.

    A stay covers its days from admission up to, not including, admission + length_of_stay. Each stay is
    copied to the date ranges it touches; a pair counts only in the range of its first common day.
    """
    stays = _known_patients(facts).where("length_of_stay > 0").select(
        "patient_id", "admission_id", F.col("admission_date").alias("start"), F.expr("date_add(admission_date, length_of_stay)").alias("end")
    )
    first, last = _range_of(F.col("start"), range_days), _range_of(F.date_sub("end", 1), range_days)
    placed = stays.withColumn("range", F.explode(F.sequence(first, last)))
    other = placed.select("patient_id", "range", *(F.col(c).alias(f"other_{c}") for c in ("admission_id", "start", "end")))
    shared, until = F.greatest("start", "other_start"), F.least("end", "other_end")
    pairs = placed.join(other, ["patient_id", "range"]).where(
        (F.col("admission_id") < F.col("other_admission_id")) & (shared < until) & (_range_of(shared, range_days) == F.col("range"))
    )
    return pairs.select(
        "patient_id", "admission_id", "other_admission_id",
        shared.alias("first_shared_day"), F.datediff(until, shared).alias("shared_days"),
    )


def readmission_rates(facts: DataFrame, within_days: int = 30) -> DataFrame:
    """Per hospital and condition: stays, and those followed by another admission of the patient in time.

    An admission counts from the day after the stay's end up to `within_days` after it. The patient's
    admissions are reduced to days first. Each stay looks into the date ranges its time span touches.
    """
    known = _known_patients(facts)
    days = known.groupBy("patient_id", "admission_date").agg(
        F.count(F.lit(1)).alias("admitted"), F.min("admission_id").alias("one_id")
    ).withColumn("range", _range_of(F.col("admission_date")))
    after, until = F.expr("date_add(admission_date, length_of_stay + 1)"), F.expr(f"date_add(admission_date, length_of_stay + {int(within_days)})")
    looks = known.select("patient_id", "admission_id", "hospital_id", "medical_condition", after.alias("after"), until.alias("until"))
    looks = looks.withColumn("range", F.explode(F.sequence(_range_of(F.col("after")), _range_of(F.col("until")))))
    again = looks.alias("l").join(
        days.alias("d"),
        (F.col("l.patient_id") == F.col("d.patient_id")) & (F.col("l.range") == F.col("d.range"))
        & F.col("d.admission_date").between(F.col("l.after"), F.col("l.until"))
        & ((F.col("d.admitted") > 1) | (F.col("d.one_id") != F.col("l.admission_id"))),
        "left_semi",
    ).select("admission_id", "hospital_id", "medical_condition").distinct()
    group = ["hospital_id", "medical_condition"]
    marked = known.select(*group, F.lit(1).alias("stay"), F.lit(0).alias("again")).unionByName(
        again.select(*group, F.lit(0).alias("stay"), F.lit(1).alias("again"))
    )
    return marked.groupBy(*group).agg(F.sum("stay").alias("stays"), F.sum("again").alias("readmitted")).withColumn(
        "rate", F.col("readmitted") / F.col("stays")
    )


def care_episodes(facts: DataFrame) -> DataFrame:
    """Stays of one patient that share a day, directly or through others, joined into one episode.

    A stay runs from admission to admission + length_of_stay, both days included. Stays are first reduced
    to one row for each patient, admission day and hospital, so the ordered pass over a patient's rows
    follows the calendar, not the number of admissions.
    """
    stay = F.greatest("length_of_stay", F.lit(0))
    daily = _known_patients(facts).groupBy("patient_id", "admission_date", "hospital_id").agg(
        F.max(stay).alias("longest"), F.count(F.lit(1)).alias("facts"), F.sum(stay).alias("total_stay"), F.sum("billing_amount").alias("billing")
    ).withColumn("end", F.expr("date_add(admission_date, longest)"))
    order = Window.partitionBy("patient_id").orderBy("admission_date", "hospital_id")
    before = F.max("end").over(order.rowsBetween(Window.unboundedPreceding, -1))
    marked = daily.withColumn("opens", F.when(before.isNull() | (F.col("admission_date") > before), F.col("admission_date")))
    marked = marked.withColumn("first_day", F.max("opens").over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    return marked.groupBy("patient_id", "first_day").agg(
        F.max("end").alias("last_day"),
        F.sum("facts").alias("facts"),
        F.size(F.collect_set("hospital_id")).cast("bigint").alias("hospitals"),
        F.sum("total_stay").alias("total_stay"),
        F.coalesce(F.sum("billing"), F.lit(0)).cast(MONEY).alias("billing"),
    ).select(
        "patient_id", "first_day", "last_day", "facts", "hospitals", "total_stay",
        F.datediff("last_day", "first_day").alias("episode_days"), "billing",
    )


def census_forecast(facts: DataFrame, cutoff: datetime.date, days: int = 28, recent_days: int = 56, history_days: int = 730) -> DataFrame:
    """Expected and true occupied beds per hospital for the `days` after `cutoff`.

    Beds come from two groups. Patients in bed at the cut-off stay on with the share of past stays that
    lasted so much longer; new ones arrive at the hospital's rate of the last `recent_days` and leave by
    the same shares. Those come from the stays begun in the last `history_days`, each counted only for as
    long as it could be watched until the cut-off. Nothing that happened later enters a forecast.
    """
    end = F.expr("date_add(admission_date, greatest(length_of_stay, 0))")
    last = F.lit(cutoff).cast("date")
    known = facts.where(F.col("admission_date") <= last).select(
        "hospital_id", F.datediff(last, "admission_date").alias("age"),
        F.when(end <= last, F.greatest("length_of_stay", F.lit(0))).alias("stay"),
    )
    # Per age and length, so that everything after this works on a few thousand rows.
    counted = known.groupBy("hospital_id", "age", "stay").agg(F.count(F.lit(1)).alias("n"))
    survival = _survival(counted.where(F.col("age") < history_days))
    ahead = F.explode(F.sequence(F.lit(1), F.lit(days))).alias("ahead")
    share = survival.select(F.col("day").alias("from_day"), F.col("share").alias("from_share"))
    later = survival.select(F.col("day").alias("to_day"), F.col("share").alias("to_share"))
    in_bed = counted.where(F.col("stay").isNull()).select("hospital_id", "age", "n", ahead).join(
        share, F.col("age") == F.col("from_day"), "left"
    ).join(later, F.col("age") + F.col("ahead") == F.col("to_day"), "left").select(
        "hospital_id", "ahead", (F.col("n") * F.coalesce(F.col("to_share") / F.col("from_share"), F.lit(0.0))).alias("beds")
    )
    arrivals = counted.where(F.col("age") < recent_days).groupBy("hospital_id").agg((F.sum("n") / recent_days).alias("rate"))
    stayed = Window.orderBy("to_day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    kept = later.where(F.col("to_day") < days).select((F.col("to_day") + 1).alias("ahead"), F.sum("to_share").over(stayed).alias("kept"))
    fresh = arrivals.select("hospital_id", "rate", ahead).join(kept, "ahead").select("hospital_id", "ahead", (F.col("rate") * F.col("kept")).alias("beds"))
    none = counted.select("hospital_id").distinct().select("hospital_id", ahead, F.lit(0.0).alias("beds"))
    expected = none.unionByName(in_bed).unionByName(fresh).groupBy("hospital_id", "ahead").agg(F.sum("beds").alias("expected_beds"))
    first_day, last_day = F.date_add(last, 1), F.date_add(last, days)
    occupied = facts.select("hospital_id", F.greatest("admission_date", first_day).alias("from"), F.least(F.date_sub(end, 1), last_day).alias("to"))
    occupied = occupied.where(F.col("from") <= F.col("to")).select(
        "hospital_id", F.explode(F.sequence(F.datediff("from", last), F.datediff("to", last))).alias("ahead")
    ).groupBy("hospital_id", "ahead").agg(F.count(F.lit(1)).alias("occupied"))
    return expected.join(occupied, ["hospital_id", "ahead"], "left").select(
        "hospital_id", F.date_add(last, F.col("ahead")).alias("day"), "expected_beds", F.coalesce("occupied", F.lit(0)).cast("bigint").alias("occupied_beds")
    )


def _survival(counted: DataFrame) -> DataFrame:
    """day and share of stays that last longer than it, from rows of age (days watched), stay (NULL: not over) and n.

    On each day, the stays that end are compared with those still watched then.
    """
    seen = F.coalesce("stay", "age")
    ends = counted.groupBy(seen.alias("day")).agg(
        F.sum("n").alias("gone"), F.coalesce(F.sum(F.when(F.col("stay").isNotNull(), F.col("n"))), F.lit(0)).alias("ended")
    )
    every = ends.agg(F.max("day").alias("top")).where("top is not null").select(F.explode(F.sequence(F.lit(0), "top")).alias("day"))
    on = every.join(ends, "day", "left").fillna(0, ["gone", "ended"])
    from_here = Window.orderBy(F.desc("day")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    watched = on.withColumn("watched", F.sum("gone").over(from_here))
    so_far = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    lasting = F.greatest(1 - F.col("ended") / F.col("watched"), F.lit(1e-9))
    return watched.select("day", F.exp(F.sum(F.ln(lasting)).over(so_far)).alias("share"))
