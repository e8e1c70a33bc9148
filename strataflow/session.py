"""Session settings and the shared folder where jobs keep their stores, staging data and checkpoints."""

from __future__ import annotations

import datetime as dt
import os
import shutil
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Settings the jobs rely on: UTC session time, adaptive execution with skew-join splitting.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


def build_session(master: str | None = None, app_name: str = "strataflow", **conf: str) -> SparkSession:
    """A session with the recommended settings (and the web UI off)."""
    builder = SparkSession.builder.appName(app_name).config("spark.ui.enabled", "false")
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    send_package(spark)
    return spark


_sent_to: set[str] = set()


def send_package(spark: SparkSession) -> None:
    """Send this package to the executors, whose Python workers import it; once per application.

    Jobs do this when they read their tables, so it need not be installed on the cluster.
    """
    context = spark.sparkContext
    if context.applicationId not in _sent_to:
        package = os.path.dirname(os.path.abspath(__file__))
        # only the driver reads this file; Spark passes it on
        archive = os.path.join(tempfile.mkdtemp(prefix="strataflow-package-"), "strataflow")
        root, name = os.path.split(package)
        context.addPyFile(shutil.make_archive(archive, "zip", root, name))
        _sent_to.add(context.applicationId)


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared folder: ``spark.checkpoint.dir``, or else the context's checkpoint folder.

    In local mode a session with neither gets a new temporary folder as its
    checkpoint folder; on a cluster the setting is required, since a
    machine-local folder would not be visible to the executors.
    """
    context = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None)
    if root and not context.getCheckpointDir():
        context.setCheckpointDir(root)
    root = root or context.getCheckpointDir()
    if not root:
        if not context.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
        context.setCheckpointDir(tempfile.mkdtemp(prefix="strataflow-"))
        root = context.getCheckpointDir()
    return root.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A new folder for one run of ``job`` under the shared root (never reused)."""
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{shared_root(spark)}/strataflow/{job}/{stamp}-{uuid.uuid4().hex[:12]}"


@contextmanager
def per_file_writes(spark: SparkSession) -> Iterator[None]:
    """Keep a write's shuffle at full parallelism while it runs.

    A write creating one file per partition value costs per file, not per
    byte; adaptive execution would otherwise merge a small but many-keyed
    input into one task that creates every file alone.
    """
    key = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(key, None)
    spark.conf.set(key, "false")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, before)


@contextmanager
def listing_parallelism(spark: SparkSession) -> Iterator[None]:
    """List a many-folder store with one listing task per core rather than per folder.

    Stores keyed by partition folders (one per object key or per coin and
    day) hold many small folders; Spark lists them with a distributed job
    whose task count defaults to the number of folders (up to 10000), which
    is mostly task overhead.  The listing happens when the DataFrame is
    created, so only that call needs the setting.
    """
    key = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    before = spark.conf.get(key, None)
    spark.conf.set(key, str(max(spark.sparkContext.defaultParallelism, 1)))
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, before)
