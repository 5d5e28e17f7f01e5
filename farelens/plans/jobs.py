"""Runnable jobs: each takes a Spark session and a data directory.

A job loads the source tables of the directory (see
:mod:`farelens.plans.inputs`), builds the layers it needs and returns its
result as a lazy DataFrame. Jobs that store tables (ingest, the staged run,
incremental refresh, streaming) live in :mod:`farelens.plans.stages` and
:mod:`farelens.streaming`.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelens.operators.cleaning import clean_trips
from farelens.plans import advice, diagnostics, driving, inputs, prediction, reports
from farelens.sources.deliveries import latest_delivery_rows, with_bronze_columns
from farelens.sources.schemas import RATE_CODE, SURCHARGES

def _silver(spark: SparkSession, data_dir: str) -> DataFrame:
    return inputs.silver(spark, data_dir)


# --- silver and its variants ------------------------------------------------

def clean_trips_valid_passengers_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver trips with the rider rule on: 1 to 6 riders, null allowed."""
    return inputs.silver(spark, data_dir, passengers=(1, 6))


# --- the seven reports -------------------------------------------------------

def earnings_by_zone_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.earnings_by_zone(_silver(spark, data_dir))


def earnings_by_hour_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.earnings_by_hour(_silver(spark, data_dir))


def trip_distance_analysis_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.trip_distance_analysis(_silver(spark, data_dir))


def payment_type_analysis_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.payment_type_analysis(_silver(spark, data_dir))


def hourly_rate_by_zone_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.hourly_rate_by_zone(_silver(spark, data_dir))


def underserved_routes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.underserved_routes(_silver(spark, data_dir))


def day_of_week_analysis_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.day_of_week_analysis(_silver(spark, data_dir))


# --- further reports ---------------------------------------------------------

def hourly_rate_by_route_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.hourly_rate_by_route(_silver(spark, data_dir))


def hourly_rate_zone_to_borough_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.hourly_rate_zone_to_borough(_silver(spark, data_dir))


def payment_three_way_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.payment_three_way(_silver(spark, data_dir))


def distance_band_share_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.distance_band_share(_silver(spark, data_dir))


def payment_method_share_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.payment_method_share(_silver(spark, data_dir))


def rare_routes_by_month_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.rare_routes_by_month(_silver(spark, data_dir))


def zone_scorecard_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.zone_scorecard(_silver(spark, data_dir))


def hourly_rate_by_zone_per_month_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.hourly_rate_by_zone_per_month(_silver(spark, data_dir))


def underserved_routes_per_month_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.underserved_routes_per_month(_silver(spark, data_dir))


def route_volume_distribution_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.route_volume_distribution(_silver(spark, data_dir))


def daily_earnings_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.daily_earnings(_silver(spark, data_dir))


def monthly_earnings_trend_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.monthly_earnings_trend(_silver(spark, data_dir))


def earnings_by_weekday_hour_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.earnings_by_weekday_hour(_silver(spark, data_dir))


def earnings_by_borough_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.earnings_by_borough(_silver(spark, data_dir))


def earnings_by_zone_hour_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.earnings_by_zone_hour(_silver(spark, data_dir))


def tip_percentage_by_zone_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.tip_percentage_by_zone(_silver(spark, data_dir))


def duration_class_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.duration_class_counts(_silver(spark, data_dir))


def trip_id_collisions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.trip_id_collisions(_silver(spark, data_dir))


def approx_distinct_trip_ids_by_month_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.approx_distinct_trip_ids_by_month(_silver(spark, data_dir))


def approx_duration_quantiles_by_hour_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.approx_duration_quantiles_by_hour(_silver(spark, data_dir))


# --- advice -----------------------------------------------------------------

def best_and_worst_hour_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return advice.best_and_worst_hour(_silver(spark, data_dir))


def best_and_worst_day_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return advice.best_and_worst_day(_silver(spark, data_dir))


def best_and_worst_distance_band_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return advice.best_and_worst_distance_band(_silver(spark, data_dir))


def best_and_worst_payment_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return advice.best_and_worst_payment(_silver(spark, data_dir))


def headline_advice_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return advice.headline_advice(_silver(spark, data_dir))


def backtest_advice_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return advice.backtest_advice(inputs.silver(spark, data_dir, keep=("source_month",)))


# --- where to wait, when to start, which trips to take ------------------------

def start_zone_value_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return driving.start_zone_value(_silver(spark, data_dir))


def steady_pickup_zones_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return driving.steady_pickup_zones(_silver(spark, data_dir), inputs.bronze(spark, data_dir))


def airport_trip_earnings_job(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = latest_delivery_rows(inputs.trip_rows(spark, data_dir, RATE_CODE))
    silver = clean_trips(with_bronze_columns(rows, keep=tuple(RATE_CODE)), inputs.zones(spark, data_dir), keep=tuple(RATE_CODE))
    return driving.airport_trip_earnings(silver)


def card_premium_causes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return driving.card_premium_causes(_silver(spark, data_dir))


def zone_supply_and_demand_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return driving.zone_supply_and_demand(_silver(spark, data_dir))


def best_shift_start_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return driving.best_shift_start(_silver(spark, data_dir))


def idle_time_by_distance_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return driving.idle_time_by_distance(_silver(spark, data_dir))


def reposition_gain_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return driving.reposition_gain(_silver(spark, data_dir))


def predict_trip_earnings_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted earnings of the newest month's trips, learned from all trips before it."""
    newest = inputs.bronze(spark, data_dir).agg(F.max("source_month")).first()[0]
    silver, month = _silver(spark, data_dir), F.lit(f"{newest}-01").cast("date")
    return prediction.predict_trip_earnings(silver.filter(F.col("pickup_date") < month),
                                            silver.filter((F.col("pickup_date") >= month) & (F.col("pickup_date") < F.add_months(month, 1))))


def forecast_zone_demand_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast trips of the newest month beside those that took place, for each zone, day and hour."""
    month = dt.date.fromisoformat(inputs.bronze(spark, data_dir).agg(F.max("source_month")).first()[0] + "-01")
    silver, keys = _silver(spark, data_dir), ["pickup_zone", "pickup_date", "pickup_hour"]
    forecast = prediction.forecast_zone_demand(silver.filter(F.col("pickup_date") < F.lit(month)), inputs.zones(spark, data_dir), month)
    taken = silver.filter(F.trunc("pickup_date", "month") == F.lit(month)).groupBy(*keys).agg(F.count("*").alias("trips"))
    return forecast.join(taken, keys, "left").select(*keys, F.coalesce("trips", F.lit(0)).alias("trips"), "forecast_trips")


# --- diagnostics ------------------------------------------------------------

def fare_component_check_job(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = latest_delivery_rows(inputs.trip_rows(spark, data_dir, SURCHARGES))
    return diagnostics.fare_component_check(with_bronze_columns(rows, keep=tuple(SURCHARGES)))


def quality_profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return diagnostics.quality_profile(inputs.bronze(spark, data_dir), inputs.zones(spark, data_dir))


def stray_date_rows_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return diagnostics.stray_date_rows(inputs.bronze(spark, data_dir))


def repeated_raw_rows_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return diagnostics.repeated_raw_rows(inputs.bronze(spark, data_dir))


def unmapped_location_ids_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return diagnostics.unmapped_location_ids(inputs.bronze(spark, data_dir), inputs.zones(spark, data_dir))


def zone_name_collisions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return diagnostics.zone_name_collisions(inputs.zones(spark, data_dir))


def duplicate_zone_codes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return diagnostics.duplicate_zone_codes(inputs.zones(spark, data_dir))


def corrected_month_changes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return diagnostics.corrected_month_changes(inputs.trip_rows(spark, data_dir))


def monthly_file_inventory_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return diagnostics.monthly_file_inventory(inputs.trip_rows(spark, data_dir))


def load_run_status_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return diagnostics.load_run_status(inputs.load_log(spark, data_dir))


def file_schema_check_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return diagnostics.file_schema_check(spark, inputs.trip_tables(spark, data_dir))
