"""Reading the stored tables: one Parquet dataset per table under a tables folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clinicflow import schemas as S
from clinicflow.operators.tables import bind_columns


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """A stored table; filters and column choices are pushed into the Parquet scan."""
    return spark.read.parquet(table_path(tables_dir, name))


def read_bookings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The bookings extract, bound by position to the 37 bookings columns."""
    return bind_columns(read_table(spark, tables_dir, "bookings"), S.BOOKING_COLUMNS)


def read_agenda(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The agenda extract, bound by position to the 42 agenda columns."""
    return bind_columns(read_table(spark, tables_dir, "agenda"), S.AGENDA_COLUMNS)


def read_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The service catalog sheet with its sheet row numbers."""
    df = read_table(spark, tables_dir, "service_catalog")
    return df.select(*S.CATALOG_COLUMNS, df["row_ordinal"].cast("bigint").alias("row_ordinal"))


def read_appointment_inputs(spark: SparkSession, tables_dir: str):
    """(bookings, agenda, catalog) of one tables folder."""
    return (read_bookings(spark, tables_dir), read_agenda(spark, tables_dir),
            read_catalog(spark, tables_dir))
