"""Where jobs keep their saved tables.

Jobs that persist state (point lookups, archives, reports, stream checkpoints) write below one
shared work folder. On a cluster this is the folder named by ``spark.checkpoint.dir``, which the
cluster sets to shared storage; the library never falls back to a machine-local folder.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import SparkSession

# Layout version of the saved tables; a new version starts from empty state.
STATE_FORMAT = 6


def work_root(spark: SparkSession) -> str:
    """The shared folder for saved tables, read from the session's ``spark.checkpoint.dir``."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; set it to a shared folder so jobs can save tables"
        )
    return root.rstrip("/")


def work_dir(spark: SparkSession, source_dir: str, *parts: str) -> str:
    """A folder for tables derived from ``source_dir``, kept apart from other sources."""
    tag = hashlib.sha1(source_dir.rstrip("/").encode()).hexdigest()[:12]
    return "/".join([work_root(spark), "gridzonal", f"v{STATE_FORMAT}", tag, *parts])


def table_path(source_dir: str, name: str) -> str:
    """Path of a Parquet table ``name`` inside ``source_dir``."""
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def stored_path(spark: SparkSession, path: str):
    """The file system that holds ``path``, and the path in its own terms."""
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), place
