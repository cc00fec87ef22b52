"""Taxi trip jobs over ``taxi_trips``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventide.operators import trips
from eventide.sources.tables import read_table


def run_trip_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trips.trip_stats(read_table(spark, tables_dir, "taxi_trips"))


def run_trips_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trips.trips_by_hour(read_table(spark, tables_dir, "taxi_trips"))


def run_trips_by_payment(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trips.trips_by_payment(read_table(spark, tables_dir, "taxi_trips"))


def run_trips_by_distance_band(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trips.trips_by_distance_band(read_table(spark, tables_dir, "taxi_trips"))


def run_trip_total_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trips.trip_total_audit(read_table(spark, tables_dir, "taxi_trips"))


def run_trip_histograms(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trips.trip_histograms(read_table(spark, tables_dir, "taxi_trips"))
