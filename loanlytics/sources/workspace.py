"""Where jobs publish their tables, models and stream checkpoints.

Everything goes under the shared folder the cluster names in
``spark.checkpoint.dir``, so outputs survive executor loss and every executor
can read them. Only a local session without that setting gets a fresh
temporary folder of its own.
"""

from __future__ import annotations

import hashlib
import os
import re
import tempfile

from pyspark.sql import SparkSession

_LOCAL_ROOTS: dict[int, str] = {}


def shared_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session, set up on first use."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder shared by all executors; "
                "jobs publish their tables and checkpoints there"
            )
        key = id(spark.sparkContext)
        if key not in _LOCAL_ROOTS:
            _LOCAL_ROOTS[key] = tempfile.mkdtemp(prefix="loanlytics-")
        root = _LOCAL_ROOTS[key]
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(os.path.join(root, "rdd-checkpoints"))
    return root


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder is there; any failure to find out is raised."""
    location = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return location.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(location)


def numbered_folders(spark: SparkSession, path: str, name: str, holding: str = "") -> list[int]:
    """The numbers n of the folders ``<path>/<name>=<n>``, or of those that hold the file ``holding``."""
    pattern = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(os.path.join(path, f"{name}=*", holding).rstrip("/"))
    found = pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(pattern)
    return [int(re.search(rf"/{name}=(\d+)", file.getPath().toString())[1]) for file in found or []]


def dataset_tag(data_dir: str) -> str:
    """Short stable name for an input folder, so runs over different inputs never collide."""
    norm = os.path.abspath(data_dir).rstrip("/")
    digest = hashlib.sha1(norm.encode("utf-8")).hexdigest()[:10]
    base = "".join(ch if ch.isalnum() or ch in "._-" else "_" for ch in os.path.basename(norm))
    return f"{base}-{digest}"


def job_path(spark: SparkSession, data_dir: str, *parts: str) -> str:
    """Output location of a job over the tables in ``data_dir``.

    The path depends only on the input folder and the job, so a rerun
    replaces its earlier output instead of adding to it.
    """
    return os.path.join(shared_root(spark), "loanlytics", dataset_tag(data_dir), *parts)
