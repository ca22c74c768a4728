"""Spark session helpers and the shared work folder.

Jobs that write intermediate tables (to cut lineage, or because writing is
their purpose) put them under the folder named by ``spark.checkpoint.dir``,
which on a cluster is a shared, durable location.  Without that setting they
use a folder below ``spark.sql.warehouse.dir``.  That is for tests and trials
on one machine; a cluster must name a shared folder.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "rookery",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs rely on."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Falls back to the SparkContext's checkpoint directory when only that is
    set.  When neither is set, the session gets one below
    ``spark.sql.warehouse.dir`` (the shared location Spark itself uses for
    managed tables), and the setting is recorded on the session.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
        root = f"{warehouse}/_rookery_checkpoints"
        spark.conf.set("spark.checkpoint.dir", root)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def work_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder path under the shared folder for one run."""
    return f"{checkpoint_root(spark)}/rookery/{name}-{uuid.uuid4().hex[:12]}"


def lasting_path(spark: SparkSession, name: str, inputs: object) -> str:
    """A folder path under the shared folder that every process finds again for the same
    ``inputs``, any value with a stable text."""
    return f"{checkpoint_root(spark)}/rookery/{name}-{hashlib.sha256(repr(inputs).encode()).hexdigest()[:16]}"


def written(rows: DataFrame, name: str) -> DataFrame:
    """``rows``, computed once and read from the shared folder. Parquet takes a fraction
    of what a checkpoint of the same rows takes."""
    path = work_path(rows.sparkSession, name)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
