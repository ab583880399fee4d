"""The work folder in a plain session, and where a cluster's session names none."""

import os
import subprocess
import sys
import types

import pytest

from aerocase.session import checkpoint_root

PLAIN = """
from pyspark.sql import SparkSession
from aerocase.session import checkpoint_root, work_location
spark = SparkSession.builder.master("local[1]").config("spark.ui.enabled", "false").getOrCreate()
assert spark.conf.get("spark.checkpoint.dir", None) is None
root = checkpoint_root(spark)
assert checkpoint_root(spark) == root and work_location(spark, "x").startswith(root)
spark.range(3).checkpoint(eager=True)
spark.range(3).write.parquet(work_location(spark, "rows"))
print("fine")
"""


def test_plain_session_gets_a_private_folder(tmp_path):
    """An empty configuration folder stands for a machine without any presets."""
    env = {**os.environ, "SPARK_CONF_DIR": str(tmp_path), "TMPDIR": str(tmp_path)}
    run = subprocess.run([sys.executable, "-c", PLAIN], env=env, capture_output=True, text=True, timeout=120)
    assert run.stdout.strip().endswith("fine"), run.stderr[-2000:]


def test_a_cluster_must_name_a_shared_folder():
    unset = types.SimpleNamespace(get=lambda key, default=None: default)
    context = types.SimpleNamespace(master="spark://made-up:7077", getConf=lambda: unset, getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        checkpoint_root(types.SimpleNamespace(conf=unset, sparkContext=context))
