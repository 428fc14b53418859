"""Session settings on a session without any configuration."""

from __future__ import annotations

import os
import subprocess
import sys

import rentscope

SCRIPT = """
from pyspark.sql import SparkSession
from rentscope.session import configure, new_store_root
spark = configure(SparkSession.builder.master("local[1]").config("spark.ui.enabled", "false").getOrCreate())
root = new_store_root(spark, "try")
spark.range(3).checkpoint().write.parquet(root)
print(root, spark.read.parquet(root).count())
"""


def test_local_session_without_settings(tmp_path):
    source = os.path.dirname(os.path.dirname(rentscope.__file__))
    env = os.environ | {"SPARK_CONF_DIR": str(tmp_path), "PYTHONPATH": source}
    done = subprocess.run([sys.executable, "-c", SCRIPT], env=env, capture_output=True, text=True, timeout=300)
    assert done.returncode == 0, done.stderr[-2000:]
    root, rows = done.stdout.split()[-2:]
    assert root.startswith("file:///") and rows == "3"
