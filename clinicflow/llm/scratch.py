"""Intermediate tables of one run, written to the shared folder and read back.

A written table cuts the lineage: a lost executor costs a reread, not a recomputation,
and steps that use the table twice compute it once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clinicflow.session import run_folder
from clinicflow.sources.workbooks import ship_package


class Scratch:
    """A fresh folder for the intermediate tables of one run."""

    def __init__(self, spark: SparkSession, name: str):
        ship_package(spark)  # the tasks of a run import this package
        self.spark = spark
        self.root = run_folder(spark, name)

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def keep(self, df: DataFrame, name: str) -> DataFrame:
        """Write ``df`` once under ``name`` and return the written table."""
        df.write.option("compression", "zstd").parquet(self.path(name))
        return self.spark.read.schema(df.schema).parquet(self.path(name))

    def drop(self, name: str) -> None:
        """Remove a table that this run wrote and no longer reads."""
        jvm = self.spark.sparkContext._jvm
        path = jvm.org.apache.hadoop.fs.Path(self.path(name))
        path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
