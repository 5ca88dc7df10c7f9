"""Publishing results as Parquet tables partitioned by period, replaceable by rerun.

A rerun of a period replaces that period and nothing else: data is written with
dynamic partition overwrite, so partitions the new data does not contain stay
untouched.  Periods that a rerun covers but leaves without rows are cleared by
overwriting them with an empty frame, so stale rows never outlive a rerun.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clinicflow.session import checkpoint_dir

NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
# characters Spark escapes in partition folder names
_ESCAPED = set('"#%\'*/:=?\\\x7f{[]^') | {chr(c) for c in range(1, 32)}


def partition_dir(values: dict[str, object]) -> str:
    """The relative folder of one partition, escaped as Spark writes it."""
    parts = []
    for name, value in values.items():
        if value is None or value == "":
            text = NULL_PARTITION
        else:
            text = "".join(f"%{ord(ch):02X}" if ch in _ESCAPED else ch for ch in str(value))
        parts.append(f"{name}={text}")
    return "/".join(parts)


def _write_partitions(df: DataFrame, path: str, partition_cols: Sequence[str]) -> None:
    """Dynamic overwrite of the partitions present in ``df``.

    The ``rebalance`` hint clusters rows by partition value before the write, so
    a task writes few partitions instead of one small file for each; adaptive
    execution splits a partition value holding a large share of the rows over
    several tasks and merges small ones.
    """
    (df.hint("rebalance", *partition_cols).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
       .partitionBy(*partition_cols).parquet(path))


def _clear(spark: SparkSession, data_schema: T.StructType, folder: str) -> None:
    """Replace one partition's content with no rows."""
    empty = spark.createDataFrame([], data_schema)
    empty.coalesce(1).write.mode("overwrite").parquet(folder)


def published_schema(df: DataFrame, partition_cols: Sequence[str]) -> T.StructType:
    """Schema to read a published table with: data columns, then text partition columns."""
    data = [f for f in df.schema.fields if f.name not in partition_cols]
    parts = [T.StructField(c, T.StringType(), True) for c in partition_cols]
    return T.StructType(data + parts)


def read_published(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """A published table read back; partition columns keep their text values."""
    return spark.read.schema(schema).parquet(path)


def _files_by_partition(spark: SparkSession, path: str) -> dict[str, set[str]]:
    """Data files of each partition folder of a published table; none if it is new."""
    root = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    found: dict[str, set[str]] = {}
    files = fs.listFiles(root, True) if fs.exists(root) else None
    while files is not None and files.hasNext():
        folder, _, name = files.next().getPath().toString().rpartition("/")
        if not name.startswith(("_", ".")):
            found.setdefault(folder[folder.index(root.getName()) + len(root.getName()) + 1:],
                             set()).add(name)
    return found


def publish_by_period(df: DataFrame, path: str, partition_cols: Sequence[str],
                      covered: Iterable[Sequence[object]] | None = None,
                      covers_all: bool = False, materialize: bool = False) -> None:
    """Replace the partitions ``df`` has rows for; clear ``covered`` ones it has none for.

    Partition columns must be text.  With ``covers_all``, ``df`` is the whole table, and every
    published partition that it has no rows for is cleared.  What the write left behind shows
    in the table's files, so ``df`` is computed once.  ``materialize`` checkpoints ``df`` first
    (to the shared checkpoint folder), for a small result that is costly to recompute.
    """
    spark = df.sparkSession
    if materialize:
        checkpoint_dir(spark)
        df = df.checkpoint(eager=True)
    clears = covers_all or covered is not None
    before = _files_by_partition(spark, path) if clears else {}
    _write_partitions(df, path, partition_cols)
    if not before:
        return
    after = _files_by_partition(spark, path)
    stale = {folder for folder, files in before.items() if files & after.get(folder, set())}
    if not covers_all:
        stale &= {partition_dir(dict(zip(partition_cols, values))) for values in covered}
    data_schema = T.StructType([f for f in df.schema.fields if f.name not in partition_cols])
    for folder in stale:
        _clear(spark, data_schema, f"{path}/{folder}")


def publish_table(df: DataFrame, path: str) -> DataFrame:
    """Write a whole table in place of its earlier version, and read it back."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def publish_label(df: DataFrame, path: str, label: str,
                  label_col: str = "period_label") -> DataFrame:
    """Publish one run's result under its label, replacing an earlier run of that label.

    The label's folder is overwritten whole, even when the new result is empty.
    Returns the published rows read back.
    """
    data = df.drop(label_col) if label_col in df.columns else df
    data.write.mode("overwrite").parquet(f"{path}/{partition_dir({label_col: label})}")
    schema = published_schema(data, [label_col])
    return read_published(df.sparkSession, path, schema).where(F.col(label_col) == label)
