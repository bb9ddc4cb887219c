"""Session helpers: a recommended session builder and the shared work folder.

Jobs that write tables or streaming checkpoints place them under the folder the
cluster names in ``spark.checkpoint.dir``. Only a local session with no such
setting gets a private folder of its own, so tests and laptops work unchanged.
"""

from __future__ import annotations

import hashlib
import re
import tempfile
import uuid

from pyspark.sql import SparkSession


def build_session(master: str = "local[*]", app_name: str = "spikewatch",
                  shuffle_partitions: int = 8, rocksdb_state: bool = False, **conf: str) -> SparkSession:
    """A session with UTC time, adaptive execution and no web UI.

    ``rocksdb_state`` keeps streaming operator state in RocksDB on local disk
    (with changelog checkpoints) instead of executor memory, for long windows
    or many keys. Further settings are passed as keyword arguments with ``__``
    for dots (``spark__sql__files__maxPartitionBytes="256m"``).
    """
    builder = (
        SparkSession.builder.master(master).appName(app_name)
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.ui.enabled", "false")
    )
    if rocksdb_state:
        builder = (builder
                   .config("spark.sql.streaming.stateStore.providerClass",
                           "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
                   .config("spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled", "true"))
    for key, value in conf.items():
        builder = builder.config(key.replace("__", "."), value)
    return builder.getOrCreate()


def work_root(spark: SparkSession) -> str:
    """The shared folder for tables and checkpoints written by jobs.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint folder).
    A local-mode session without one gets a fresh private folder; a cluster
    session without one is an error, since a machine-local folder would not
    survive the loss of an executor.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running jobs that write")
    root = tempfile.mkdtemp(prefix="spikewatch-")
    sc.setCheckpointDir(root)
    return sc.getCheckpointDir().rstrip("/")


def run_folder(spark: SparkSession, name: str) -> str:
    """A new folder under the work root for one run of a job."""
    return f"{work_root(spark)}/{name}/{uuid.uuid4().hex}"


def table_folder(spark: SparkSession, name: str, *parts: str) -> str:
    """A stable folder under the work root, so a rerun overwrites it.

    ``parts`` (such as the input folder) name the folder: their characters
    outside letters, digits, ``.``, ``_`` and ``-`` are replaced, and a short
    hash keeps different inputs apart, so URIs like ``s3a://bucket/x`` are safe.
    """
    if not parts:
        return f"{work_root(spark)}/tables/{name}"
    joined = "|".join(parts)
    readable = re.sub(r"[^A-Za-z0-9._-]+", "_", joined).strip("_")[-80:]
    digest = hashlib.sha1(joined.encode("utf-8")).hexdigest()[:10]
    return f"{work_root(spark)}/tables/{name}/{readable}-{digest}"
