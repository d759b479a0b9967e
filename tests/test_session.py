"""The shared folder of a session that has no settings of its own."""

import os
import subprocess
import sys
from pathlib import Path

SCRIPT = """
from pyspark.sql import SparkSession
from faregrid.session import shared_dir, written

spark = SparkSession.builder.master("local[1]").config("spark.ui.enabled", "false").getOrCreate()
assert spark.conf.get("spark.checkpoint.dir", None) is None
assert shared_dir(spark) == shared_dir(spark)
assert written(spark.range(3), "numbers").count() == 3
"""


def test_a_local_session_without_settings_gets_a_folder(tmp_path):
    root = str(Path(__file__).resolve().parent.parent)
    env = os.environ | {"SPARK_CONF_DIR": str(tmp_path), "PYTHONPATH": root, "TMPDIR": str(tmp_path)}
    subprocess.run([sys.executable, "-c", SCRIPT], env=env, check=True, timeout=120)
