"""Session-level settings: where shared output goes and how to build a session.

Jobs never pick a machine-local folder on their own.  Published tables and cut
lineage live under the shared folder the cluster names in ``spark.checkpoint.dir``
(or under ``clinicflow.output.root`` when that is set).  Only a local-mode session
with neither set, as in tests, gets a fresh folder of its own; on a cluster the
shared folder must be configured.
"""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid

from pyspark.sql import SparkSession

OUTPUT_ROOT_CONF = "clinicflow.output.root"


def checkpoint_dir(spark: SparkSession) -> str:
    """The reliable checkpoint folder of this session, set up if it is unset."""
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a folder shared by the cluster")
        configured = tempfile.mkdtemp(prefix="clinicflow-checkpoint-")
    spark.sparkContext.setCheckpointDir(configured)
    return spark.sparkContext.getCheckpointDir()


def output_root(spark: SparkSession) -> str:
    """Root folder of published tables: the configured root, else beside the checkpoints."""
    configured = spark.conf.get(OUTPUT_ROOT_CONF, None)
    if configured:
        return configured.rstrip("/")
    root = checkpoint_dir(spark).rstrip("/") + "/clinicflow-output"
    spark.conf.set(OUTPUT_ROOT_CONF, root)
    return root


def dataset_root(spark: SparkSession, tables_dir: str) -> str:
    """Publishing root for results computed from one tables folder."""
    key = hashlib.sha1(os.path.abspath(tables_dir).encode()).hexdigest()[:12]
    return f"{output_root(spark)}/dataset-{key}"


def run_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder under the output root for one run of a job."""
    return f"{output_root(spark)}/{name}/run-{uuid.uuid4().hex[:12]}"


def local_session(cores: int = 8, shuffle_partitions: int = 8) -> SparkSession:
    """A local session for tests and benchmarks, with AQE on and the web UI off."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName("clinicflow")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .getOrCreate()
    )
