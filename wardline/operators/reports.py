"""Reports over the admission fact and its dimensions: revenue, stay, flow, census, geography.

Facts are reduced by partial aggregation before anything is spread over a calendar, so
windows only ever run over per-day or per-period rows (a few thousand per hospital), never
over facts. Calendars are generated with `sequence` from scalar subqueries of the fact's
date bounds, which avoids cross joins and driver round trips.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardline.operators.slices import MONEY, revenue_by_period
from wardline.schema import UNKNOWN_ID


def admissions_star(facts: DataFrame, patients: DataFrame, doctors: DataFrame, hospitals: DataFrame, insurers: DataFrame) -> DataFrame:
    """Every fact with its patient, doctor, hospital and insurer attributes (inner joins on ids).

    The -1 Unknown members make the inner joins lossless for unmatched facts. The catalogs are
    small and broadcast when the optimizer's size check allows; the patient dimension is joined
    by shuffle, where AQE splits a very frequent patient.
    """
    return (
        facts.join(patients.select("patient_id", "patient_source_id", "patient_name", "gender", "blood_type"), "patient_id")
        .join(doctors.select("doctor_id", "doctor_name"), "doctor_id")
        .join(hospitals.select("hospital_id", "hospital_name", "hospital_latitude", "hospital_longitude"), "hospital_id")
        .join(insurers.select("insurance_id", "insurance_provider"), "insurance_id")
        .select(
            "admission_id", "source_admission_id", "patient_source_id", "patient_name", "gender",
            "blood_type", "doctor_name", "hospital_id", "hospital_name", "hospital_latitude",
            "hospital_longitude", "insurance_provider", "admission_date", "discharge_date",
            "age_at_admission", "billing_amount", "length_of_stay", "medical_condition", "admission_type",
        )
    )


def _days(start: Column, end: Column) -> Column:
    return F.explode(F.sequence(start, end, F.expr("INTERVAL 1 DAY")))


def calendar_dimension(facts: DataFrame) -> DataFrame:
    """One row per day from the least to the greatest admission or discharge date, with parts."""
    bounds = facts.select(
        F.least(F.min("admission_date"), F.min("discharge_date")).alias("lo"),
        F.greatest(F.max("admission_date"), F.max("discharge_date")).alias("hi"),
    ).where(F.col("lo").isNotNull())
    days = bounds.select(_days(F.col("lo"), F.col("hi")).alias("day"))
    return days.select(
        "day",
        F.year("day").alias("year"),
        F.quarter("day").alias("quarter"),
        F.month("day").alias("month"),
        F.dayofmonth("day").alias("day_of_month"),
        (F.weekday("day") + 1).alias("iso_weekday"),
        F.trunc("day", "month").alias("month_start"),
    )


def revenue_by_month(facts: DataFrame) -> DataFrame:
    """Admissions and billing per admission month, with the previous month and year to date."""
    return revenue_by_period(facts, ("admission",), ("month",)).select(
        F.col("period_start").alias("month_start"), F.col("facts").alias("admissions"), "billing", "previous_billing", "ytd_billing"
    )


def revenue_by_discharge_quarter(facts: DataFrame) -> DataFrame:
    """Discharges and billing per discharge quarter, with the previous quarter and year to date."""
    return revenue_by_period(facts, ("discharge",), ("quarter",)).select(
        F.year("period_start").alias("year"), F.quarter("period_start").alias("quarter"),
        F.col("facts").alias("discharges"), "billing", "previous_billing", "ytd_billing",
    )


def length_of_stay_summary(star: DataFrame, hospitals: DataFrame) -> DataFrame:
    """Count, total, mean and longest stay per hospital name and medical condition.

    Facts are grouped by hospital id; names, which hospitals may share, are joined to the groups.
    """
    by_id = star.groupBy("hospital_id", "medical_condition").agg(
        F.count(F.lit(1)).alias("admissions"), F.sum("length_of_stay").alias("total_stay"), F.max("length_of_stay").alias("max_stay")
    )
    named = by_id.join(hospitals.select("hospital_id", "hospital_name"), "hospital_id")
    return named.groupBy("hospital_name", "medical_condition").agg(
        F.sum("admissions").alias("admissions"), F.sum("total_stay").alias("total_stay"), F.max("max_stay").alias("max_stay")
    ).select(
        "hospital_name", "medical_condition", "admissions", "total_stay",
        (F.col("total_stay") / F.col("admissions")).cast("double").alias("mean_stay"), F.col("max_stay").cast("int").alias("max_stay"),
    )


def _stay_end(facts: DataFrame) -> Column:
    return F.date_add(F.col("admission_date"), F.col("length_of_stay"))


def patient_flow(facts: DataFrame) -> DataFrame:
    """Admissions, stay ends and net change per hospital and day.

    Each fact becomes two events (admission, end of stay) and one partially aggregated
    group-by counts them; a stay ends at admission + length_of_stay.
    """
    events = facts.select(
        "hospital_id",
        F.explode(F.array(
            F.struct(F.col("admission_date").alias("day"), F.lit(1).alias("a"), F.lit(0).alias("d")),
            F.struct(_stay_end(facts).alias("day"), F.lit(0).alias("a"), F.lit(1).alias("d")),
        )).alias("e"),
    )
    return events.groupBy("hospital_id", F.col("e.day").alias("day")).agg(
        F.sum("e.a").cast("bigint").alias("admissions"), F.sum("e.d").cast("bigint").alias("discharges")
    ).select(
        "hospital_id", "day", "admissions", "discharges", (F.col("admissions") - F.col("discharges")).alias("net")
    )


def daily_census(facts: DataFrame) -> DataFrame:
    """Occupied beds per hospital and day over the whole calendar, zero days included.

    Occupancy is the running sum of admissions minus stay ends. Each day with a change stands for the days
    until the next one, and a hospital's first also for those before it. The calendar's bounds come from
    the same counts per hospital and day, so the facts are scanned once.
    """
    changes = patient_flow(facts).where("day is not null")
    # Both counts are read here too, so that Spark sees the same aggregate and runs it once.
    bounds = changes.where("admissions + discharges > 0").agg(F.struct(F.min("day").alias("first"), F.max("day").alias("last"))).scalar()
    series = Window.partitionBy("hospital_id").orderBy("day")
    running = changes.select(
        "hospital_id", "day", bounds.alias("calendar"),
        F.sum("net").over(series.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("occupied"),
        F.lag("day").over(series).alias("previous"), F.lead("day").over(series).alias("following"),
    )
    start = F.when(F.col("previous").isNull(), F.col("calendar.first")).otherwise(F.col("day"))
    end = F.coalesce(F.date_sub("following", 1), "calendar.last")
    return running.select("hospital_id", F.col("day").alias("changed"), "occupied", _days(start, end).alias("day")).select(
        "hospital_id", "day", F.when(F.col("day") < F.col("changed"), F.lit(0)).otherwise(F.col("occupied")).cast("bigint").alias("occupied")
    )


def peak_census_by_hospital(census: DataFrame) -> DataFrame:
    """Greatest occupancy per hospital, the earliest day reaching it, and mean occupancy."""
    day_number = F.datediff(F.col("day"), F.lit("1970-01-01").cast("date"))
    peak = census.groupBy("hospital_id").agg(
        F.max(F.struct(F.col("occupied"), (-day_number).alias("neg_day"))).alias("peak"),
        F.avg("occupied").alias("mean_occupied"),
    )
    return peak.select(
        "hospital_id",
        F.col("peak.occupied").alias("peak_occupied"),
        F.date_add(F.lit("1970-01-01").cast("date"), -F.col("peak.neg_day")).alias("peak_day"),
        F.col("mean_occupied").cast("double").alias("mean_occupied"),
    )


def hospital_geo_summary(star: DataFrame, hospitals: DataFrame) -> DataFrame:
    """Admissions, billing and mean stay per hospital with coordinates (NULL for Unknown)."""
    known = F.col("hospital_id") != UNKNOWN_ID
    summary = star.groupBy("hospital_id").agg(
        F.count(F.lit(1)).alias("admissions"),
        F.sum("billing_amount").cast(MONEY).alias("billing"),
        F.avg("length_of_stay").cast("double").alias("mean_stay"),
    )
    return summary.join(hospitals, "hospital_id").select(
        "hospital_id", "hospital_name", *(F.when(known, F.col(c)).alias(c) for c in ("hospital_latitude", "hospital_longitude")),
        "admissions", "billing", "mean_stay",
    )


def demographic_summary(star: DataFrame) -> DataFrame:
    """Admissions and billing by gender, blood type and ten-year age band (NULL age kept)."""
    band = (F.floor(F.col("age_at_admission") / 10) * 10).cast("int")
    return star.groupBy("gender", "blood_type", band.alias("age_band")).agg(
        F.count(F.lit(1)).alias("admissions"), F.sum("billing_amount").cast(MONEY).alias("billing")
    )


def revenue_by_hospital_month(star: DataFrame, hospitals: DataFrame) -> DataFrame:
    """Billing, admissions and total stay per hospital and admission month."""
    monthly = star.groupBy("hospital_id", F.trunc("admission_date", "month").alias("month_start")).agg(
        F.count(F.lit(1)).alias("admissions"),
        F.sum("billing_amount").cast(MONEY).alias("billing"),
        F.sum("length_of_stay").cast("bigint").alias("total_stay"),
    )
    return monthly.join(hospitals, "hospital_id").select("hospital_id", "month_start", "hospital_name", "admissions", "billing", "total_stay")


def approx_stay_percentiles(facts: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile stay per hospital (rank error about 1/accuracy)."""
    q = F.percentile_approx("length_of_stay", [0.5, 0.9], accuracy)
    return facts.groupBy("hospital_id").agg(F.count(F.lit(1)).alias("admissions"), q.alias("q")).select(
        "hospital_id", "admissions",
        F.col("q")[0].cast("int").alias("median_stay"),
        F.col("q")[1].cast("int").alias("p90_stay"),
    )


def approx_distinct_patients(facts: DataFrame, rsd: float = 0.005) -> DataFrame:
    """Admissions and approximate distinct known patients per hospital and admission year."""
    known = F.when(F.col("patient_id") != UNKNOWN_ID, F.col("patient_id"))
    return facts.groupBy("hospital_id", F.year("admission_date").alias("year")).agg(
        F.count(F.lit(1)).alias("admissions"),
        F.approx_count_distinct(known, rsd).cast("bigint").alias("distinct_patients"),
    )


def unknown_member_usage(facts: DataFrame) -> DataFrame:
    """Facts pointing at the Unknown member of each dimension, and their share of all facts."""
    counted = facts.agg(
        F.count(F.lit(1)).alias("total"),
        *[F.count_if(F.col(c) == UNKNOWN_ID).alias(d) for d, c in (
            ("patient", "patient_id"), ("doctor", "doctor_id"), ("hospital", "hospital_id"), ("insurer", "insurance_id"),
        )],
    )
    rows = counted.select(
        "total",
        F.explode(F.array(*[
            F.struct(F.lit(d).alias("dimension"), F.col(d).alias("unknown_facts")) for d in ("patient", "doctor", "hospital", "insurer")
        ])).alias("u"),
    )
    return rows.select(
        F.col("u.dimension").alias("dimension"),
        F.col("u.unknown_facts").cast("bigint").alias("unknown_facts"),
        F.when(F.col("total") > 0, F.col("u.unknown_facts") / F.col("total")).otherwise(F.lit(0.0)).cast("double").alias("share"),
    )
