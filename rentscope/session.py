"""Session settings the jobs rely on, and the shared folder they write to."""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"

# Settings that keep plans adaptive and timestamps unambiguous.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the recommended settings that the session has not set itself."""
    for key, value in RECOMMENDED_CONF.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    shared_dir(spark)
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``, as a path with its scheme.

    On a cluster the setting must name storage every executor can reach. A
    local session without the setting gets a fresh temporary folder, since a
    local session's only machine is its own.
    """
    sc = spark.sparkContext
    path = spark.conf.get(CHECKPOINT_KEY, None) or sc.getCheckpointDir()
    if not path:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"{CHECKPOINT_KEY} is not set; set it to a folder shared by all executors"
            )
        path = tempfile.mkdtemp(prefix="rentscope-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(path)
    return with_scheme(spark, path)


def with_scheme(spark: SparkSession, path: str) -> str:
    """``path`` in the store that Spark takes it to be in, so that every reader finds the same one."""
    sc = spark.sparkContext
    place = sc._jvm.org.apache.hadoop.fs.Path(path)
    whole = place.getFileSystem(sc._jsc.hadoopConfiguration()).makeQualified(place).toString()
    return re.sub("^file:/+", "file:///", whole)


def new_store_root(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared folder for one run's written tables."""
    return f"{shared_dir(spark).rstrip('/')}/rentscope/{name}-{uuid.uuid4().hex[:12]}"
