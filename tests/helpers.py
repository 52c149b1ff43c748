"""Builders for small hand-made bronze tables and delivered lines used by the tests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.schemas import BRONZE, TABLE_ORDER
from carelake.sources.tables import Layer


def bronze_table(spark: SparkSession, name: str, text: str) -> DataFrame:
    """A bronze table from CSV text: '·' stands for a space, an empty field is NULL,
    and columns the header does not name are NULL."""
    lines = [ln for ln in text.strip().splitlines()]
    header = lines[0].split(",")
    rows = [[(v.replace("·", " ") if v != "" else None) for v in ln.split(",")] for ln in lines[1:]]
    raw = spark.createDataFrame(rows, ", ".join(f"`{h}` string" for h in header)) if rows else \
        spark.createDataFrame([], ", ".join(f"`{h}` string" for h in header))
    cols = []
    for c in BRONZE[name].columns:
        if c.name in header:
            v = F.col(c.name)
            if c.kind == "timestamp":
                v = F.regexp_replace(v, "Z$", "")
            cols.append(v.cast(c.spark_type).alias(c.name))
        else:
            cols.append(F.lit(None).cast(c.spark_type).alias(c.name))
    return raw.select(cols)


def layer(spark: SparkSession, **texts: str) -> Layer:
    return Layer(**{n: bronze_table(spark, n, texts.get(n, BRONZE[n].names[0])) for n in TABLE_ORDER})


def export_lines(spark: SparkSession, files: dict[str, list[str]]) -> DataFrame:
    """Delivered lines: file name -> its lines (header first)."""
    rows, line_id = [], 0
    for name, lines in files.items():
        for i, line in enumerate(lines, start=1):
            line_id += 1
            rows.append((line_id, name, i, line))
    return spark.createDataFrame(rows, "line_id bigint, file_name string, line_no int, line string")


def rows(df: DataFrame) -> list[tuple]:
    return sorted((tuple(r) for r in df.collect()), key=lambda t: tuple((v is None, str(v)) for v in t))
