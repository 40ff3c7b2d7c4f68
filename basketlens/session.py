"""Where jobs keep what they write.

Jobs write tables, models, logs and streaming progress under the shared
folder the cluster names in ``spark.checkpoint.dir`` (or the session's
checkpoint folder); the setting is read from the session, never invented
here.  Each input folder gets its own
sub-folder so runs over different data do not mix.
"""

from __future__ import annotations

import hashlib
import re
import uuid

from pyspark.sql import SparkSession

APP_FOLDER = "basketlens"


def shared_root(spark: SparkSession) -> str:
    """The session's checkpoint folder: the ``spark.checkpoint.dir`` setting,
    or the folder given to ``SparkContext.setCheckpointDir``."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    return root.rstrip("/")


def dataset_tag(root: str) -> str:
    """Stable, readable folder name for an input folder."""
    base = re.sub(r"[^A-Za-z0-9_.-]", "_", root.rstrip("/").rsplit("/", 1)[-1]) or "data"
    digest = hashlib.sha1(root.rstrip("/").encode()).hexdigest()[:10]
    return f"{base}-{digest}"


def run_workspace(spark: SparkSession, root: str, name: str) -> str:
    """A new output folder for one run of job ``name``, so no later run replaces its result."""
    return f"{workspace(spark, root, name)}/run-{uuid.uuid4().hex}"


def workspace(spark: SparkSession, root: str, name: str) -> str:
    """Output folder of job ``name`` over the tables in ``root``."""
    return f"{shared_root(spark)}/{APP_FOLDER}/{dataset_tag(root)}/{name}"
