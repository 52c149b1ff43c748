"""Read delivered CSV files from storage as numbered lines.

Produces the same rows as a delivered-lines table - (line_id, file_name,
line_no, line) - so the parsers and loads work on files directly.  Line
numbers are computed without moving any file through one task: a large file
is read as several blocks in parallel; each block's lines are counted, the
counts of earlier blocks of the same file are added up (one small row per
block), and each line's number is that offset plus its position in its
block.  Both uses of the scan (block counts and numbering) are planned in
one query, so they get the same file splits and read each split's lines in
the same order; no copy of the data is stored.
"""

from __future__ import annotations

import re
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carelake.operators.dimensions import attach_dimension


def _literal(folder: str) -> str:
    """A path pattern that only `folder` matches."""
    return re.sub(r"([\\*?{}\[\]])", r"\\\1", folder.strip("/"))


def read_delivery_files(spark: SparkSession, root: str, pattern: str = "*/*.csv",
                        delivery: str | None = None) -> DataFrame:
    """Lines of the files under `root` matching `pattern`; file_name is the path below root.

    With `delivery`, only that folder's .csv files are listed and read.  A line ends at a line feed only;
    a carriage return before it stays in the line.
    """
    base = root.rstrip("/")
    if delivery is not None:
        pattern = _literal(delivery) + "/*.csv"
    path = F.url_decode(F.replace(F.input_file_name(), F.lit("+"), F.lit("%2B")))
    scanned = (spark.read.option("lineSep", "\n").text(f"{base}/{pattern}")
               .select(path.alias("_path"), F.input_file_block_start().alias("_block"),
                       F.monotonically_increasing_id().alias("line_id"), F.col("value").alias("line")))
    blocks = scanned.groupBy("_path", "_block").agg(F.min("line_id").alias("_first"),
                                                    F.count(F.lit(1)).alias("_lines"))
    earlier = Window.partitionBy("_path").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = blocks.select("_path", "_block", "_first",
                            F.coalesce(F.sum("_lines").over(earlier), F.lit(0)).alias("_before"))
    keyed = offsets.withColumn("_key", F.struct("_path", "_block")).drop("_path", "_block")
    numbered = attach_dimension(scanned.withColumn("_key", F.struct("_path", "_block")), keyed, "_key")
    depth = len(pattern.strip("/").split("/"))
    name = F.regexp_extract(F.col("_path"), "((?:[^/]+/){%d}[^/]+)$" % (depth - 1), 1)
    return numbered.select(
        "line_id", name.alias("file_name"),
        (F.col("_before") + F.col("line_id") - F.col("_first") + 1).cast("int").alias("line_no"), "line")


def list_delivery_files(spark: SparkSession, root: str, delivery: str | None = None) -> DataFrame:
    """file_name (folder/name) of every file in the delivery folders under `root`, or in the one named.

    Taken from the listing that Spark makes of the folders: a scan passes over empty files.
    """
    folder = "*" if delivery is None else _literal(delivery)
    found = spark.read.text(f"{root.rstrip('/')}/{folder}/*").inputFiles()
    return spark.createDataFrame([("/".join(unquote(path).split("/")[-2:]),) for path in found], "file_name string")
