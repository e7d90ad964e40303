"""Session helpers and the shared work folder.

Jobs that must materialise something (snapshots, streaming checkpoints,
quarantine tables) write below the cluster's shared checkpoint folder, read
from ``spark.checkpoint.dir``.  Only when that setting is absent is one set,
under the SQL warehouse folder, which on a cluster is shared storage too.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession


def build_session(master: str = "local[*]", app_name: str = "cardtier",
                  shuffle_partitions: int | None = None, **conf: str) -> SparkSession:
    """A session with the settings these pipelines are tuned for.

    AQE stays on so shuffle partitions coalesce at small scale and skewed
    partitions split at large scale; the session time zone is UTC because all
    stored timestamps are UTC instants.
    """
    builder = (
        SparkSession.builder.master(master).appName(app_name)
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
    )
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in conf.items():
        builder = builder.config(key.replace("_", "."), value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def work_root(spark: SparkSession) -> str:
    """The shared folder for materialised state: the session's checkpoint dir."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not current:
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        current = warehouse.rstrip("/") + "/_cardtier_checkpoints"
        sc.setCheckpointDir(current)
        current = sc.getCheckpointDir() or current
    elif not sc.getCheckpointDir():
        sc.setCheckpointDir(current)
    return current


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, uniquely named folder below the work root for one run."""
    return f"{work_root(spark).rstrip('/')}/{purpose}-{uuid.uuid4().hex[:12]}"


def table_path(base: str, name: str) -> str:
    """Location of table ``name`` inside a folder of parquet tables."""
    return os.path.join(base, f"{name}.parquet")
