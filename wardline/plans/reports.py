"""Report jobs over the warehouse tables of a data folder (wh_admissions and its dimensions)."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.operators import reports as ops
from wardline.operators import slices, stays
from wardline.sources.tables import Inputs


def star(inputs: Inputs) -> DataFrame:
    return ops.admissions_star(inputs.admissions, inputs.patients, inputs.doctors, inputs.hospitals, inputs.insurers)


def admissions_star(spark: SparkSession, folder: str) -> DataFrame:
    """Every admission fact widened with its dimension attributes."""
    return star(Inputs(spark, folder))


def calendar_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """Gap-free calendar spanning all admission and discharge dates."""
    return ops.calendar_dimension(Inputs(spark, folder).admissions)


def revenue_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Admissions and billing per admission month with previous-month and year-to-date billing."""
    return ops.revenue_by_month(Inputs(spark, folder).admissions)


def revenue_by_discharge_quarter(spark: SparkSession, folder: str) -> DataFrame:
    """Discharges and billing per discharge quarter with previous-quarter and year-to-date billing."""
    return ops.revenue_by_discharge_quarter(Inputs(spark, folder).admissions)


def length_of_stay_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Stay statistics per hospital and medical condition."""
    tables = Inputs(spark, folder)
    return ops.length_of_stay_summary(star(tables), tables.hospitals)


def patient_flow(spark: SparkSession, folder: str) -> DataFrame:
    """Admissions, discharges and net change per hospital and day."""
    return ops.patient_flow(Inputs(spark, folder).admissions)


def daily_census(spark: SparkSession, folder: str) -> DataFrame:
    """Occupied beds per hospital and day."""
    return ops.daily_census(Inputs(spark, folder).admissions)


def peak_census_by_hospital(spark: SparkSession, folder: str) -> DataFrame:
    """Peak and mean daily occupancy per hospital."""
    return ops.peak_census_by_hospital(ops.daily_census(Inputs(spark, folder).admissions))


def hospital_geo_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Admissions, billing and mean stay per hospital with coordinates."""
    tables = Inputs(spark, folder)
    return ops.hospital_geo_summary(star(tables), tables.hospitals)


def demographic_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Admissions and billing by gender, blood type and age band."""
    return ops.demographic_summary(star(Inputs(spark, folder)))


def revenue_by_hospital_month(spark: SparkSession, folder: str) -> DataFrame:
    """Billing, admissions and stay per hospital and admission month."""
    tables = Inputs(spark, folder)
    return ops.revenue_by_hospital_month(star(tables), tables.hospitals)


def approx_stay_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median and 90th-percentile stay per hospital."""
    return ops.approx_stay_percentiles(Inputs(spark, folder).admissions)


def approx_distinct_patients(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate distinct patients per hospital and admission year."""
    return ops.approx_distinct_patients(Inputs(spark, folder).admissions)


def unknown_member_usage(spark: SparkSession, folder: str) -> DataFrame:
    """How many facts point at each dimension's Unknown member."""
    return ops.unknown_member_usage(Inputs(spark, folder).admissions)


def revenue_by_period(spark: SparkSession, folder: str, date_roles: tuple[str, ...] = tuple(slices.DATE_ROLES),
                      grains: tuple[str, ...] = slices.GRAINS) -> DataFrame:
    """Revenue by day, month, quarter and year, by admission and by discharge date, or by those chosen."""
    return slices.revenue_by_period(Inputs(spark, folder).admissions, date_roles, grains)


def dashboard_cube(spark: SparkSession, folder: str) -> DataFrame:
    """Admissions, patients, revenue and stay for every combination of period, hospital, gender and age band."""
    tables = Inputs(spark, folder)
    return slices.dashboard_cube(tables.admissions, tables.patients, tables.doctors, tables.hospitals, tables.insurers)


def overlapping_stays(spark: SparkSession, folder: str) -> DataFrame:
    """Patients recorded in two beds at once."""
    return stays.overlapping_stays(Inputs(spark, folder).admissions)


def readmission_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Share of stays followed by a readmission within 30 days, per hospital and condition."""
    return stays.readmission_rates(Inputs(spark, folder).admissions)


def care_episodes(spark: SparkSession, folder: str) -> DataFrame:
    """Each patient's overlapping or back-to-back stays as one episode."""
    return stays.care_episodes(Inputs(spark, folder).admissions)


def census_forecast(spark: SparkSession, folder: str, cutoff: datetime.date | None = None) -> DataFrame:
    """Occupied beds for the 28 days after the cut-off, by default those before the last admission."""
    facts = Inputs(spark, folder).admissions
    cutoff = cutoff or facts.agg(F.date_sub(F.max("admission_date"), 28)).first()[0]
    return stays.census_forecast(facts, cutoff or datetime.date.today())
