"""Intermediate results in the folder that every executor and the driver share, and state that Python workers keep.

The folder is the one the session names in `spark.checkpoint.dir` (or
`SparkContext.setCheckpointDir`).  A stored table cuts the lineage: an executor
lost later costs only the tasks it was running.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from typing import Any

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession


_kept: dict[tuple, Any] = {}


def kept_in_worker(make: Callable[..., Any], *args: Any) -> Any:
    """`make(*args)`, kept between the tasks of this Python worker until it keeps something else or forgets it.

    Spark runs the tasks of all jobs in the same workers, so what one operator keeps takes memory from the next.
    """
    key = (make, args)
    if key not in _kept:
        forget_kept()
        _kept[key] = make(*args)
    return _kept[key]


def forget_kept() -> None:
    """Free what earlier tasks kept in this Python worker."""
    if _kept:
        _kept.clear()
        pa.default_memory_pool().release_unused()


def new_folder(spark: SparkSession, name: str) -> str:
    """Path of a new folder under the session's shared folder."""
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if base is None:
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    return f"{base.rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write `df` once as Parquet to the shared folder and return the stored rows."""
    path = new_folder(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def file_system(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a folder that Spark names, and the folder's path on it."""
    if path.startswith("file:"):
        path = "file:///" + path.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(path) if ":" in path else (fs.LocalFileSystem(), path)
