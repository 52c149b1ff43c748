"""Load checks and data-quality reports over the bronze and silver layers.

Per-table results are unioned into one DataFrame per report, so each report
is one Spark job.  Exact distinct counts are two-level aggregations that
combine map-side (a repeated value or key collapses before the shuffle).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.functions import GENDER_CODES, MARITAL_CODES, decode, id_key, sentence_case_or_na
from carelake.operators.cleaning import SILVER_TABLES_SQL
from carelake.plans.common import silver_from
from carelake.schemas import BRONZE, SILVER, TABLE_ORDER
from carelake.sources.tables import Layer, read_bronze


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def bronze_row_counts(bronze: Layer) -> DataFrame:
    """One (table_name, row_count) row per bronze table; an empty table gives 0."""
    return _union([df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
                   for name, df in bronze.items()])


def bronze_preview(table: DataFrame, n: int = 5) -> DataFrame:
    """Any n rows of a table, unchanged, for a quick look (reads only what it needs)."""
    return table.limit(n)


def duplicate_rows_report(bronze: Layer) -> DataFrame:
    """Per table: rows, distinct rows (NULLs equal), surplus rows and values repeated at least twice."""
    parts = []
    for name, df in bronze.items():
        groups = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
        parts.append(groups.agg(
            F.coalesce(F.sum("_n"), F.lit(0)).alias("TOTAL_ROWS"), F.count(F.lit(1)).alias("DISTINCT_ROWS"),
            F.count(F.when(F.col("_n") > 1, 1)).alias("REPEATED_GROUPS"))
            .select(F.lit(name).alias("table_name"), "TOTAL_ROWS", "DISTINCT_ROWS",
                    (F.col("TOTAL_ROWS") - F.col("DISTINCT_ROWS")).alias("SURPLUS_ROWS"), "REPEATED_GROUPS"))
    return _union(parts)


def duplicate_dimension_ids(silver: Layer) -> DataFrame:
    """Folded dimension ids held by two or more silver rows, and how many distinct versions they have."""
    parts = []
    for name in ("patients", "organizations", "payers"):
        df = silver[name]
        cols = [c for c in df.columns if c != "dwh_create_date"]
        versions = df.groupBy(id_key("Id").alias("ID_KEY"), *cols).agg(F.count(F.lit(1)).alias("_n"))
        parts.append(versions.groupBy("ID_KEY").agg(F.sum("_n").alias("ROW_COUNT"),
                                                    F.count(F.lit(1)).alias("DISTINCT_VERSIONS"))
                     .filter(F.col("ROW_COUNT") >= 2)
                     .select(F.lit(name).alias("table_name"), "ID_KEY", "ROW_COUNT", "DISTINCT_VERSIONS"))
    return _union(parts)


def silver_drop_report(bronze: Layer) -> DataFrame:
    """Per required key: NULL rows, table rows and rows the silver load drops for a missing key."""
    parts = []
    for name in TABLE_ORDER:
        keys = BRONZE[name].required
        df = bronze[name]
        any_null = reduce(lambda a, b: a | b, [F.col(k).isNull() for k in keys])
        stats = df.agg(F.count(F.lit(1)).alias("TABLE_ROWS"), F.count(F.when(any_null, 1)).alias("DROPPED_ROWS"),
                       *[F.count(F.when(F.col(k).isNull(), 1)).alias(f"_null_{k}") for k in keys])
        per_key = F.explode(F.array(*[F.struct(F.lit(k).alias("key_column"), F.col(f"_null_{k}").alias("NULL_ROWS"))
                                      for k in keys])).alias("_k")
        parts.append(stats.select(per_key, "TABLE_ROWS", "DROPPED_ROWS").select(
            F.lit(name).alias("table_name"), "_k.key_column", "_k.NULL_ROWS", "TABLE_ROWS", "DROPPED_ROWS"))
    return _union(parts)


def _value_text(df: DataFrame, name: str, kind: str):
    c = F.col(name)
    if kind == "double":
        c = F.when(c == 0, F.lit(0.0)).otherwise(c)  # -0.0 and 0.0 are one value
    return c.cast("string")


def column_profile(bronze: Layer) -> DataFrame:
    """One row per bronze column: rows, NULLs, exact distinct non-NULL values, text lengths.

    Every row becomes one (table, column, value) cell per column; the cells of all five tables
    are counted in one two-level aggregation, deduplicated map-side before each exchange.
    """
    cells = []
    for name in TABLE_ORDER:
        spec = BRONZE[name]
        cell = F.explode(F.array(*[
            F.struct(F.lit(i + 1).alias("pos"), _value_text(bronze[name], c.name, c.kind).alias("v"))
            for i, c in enumerate(spec.columns)])).alias("_cell")
        cells.append(bronze[name].select(F.lit(name).alias("table_name"), cell)
                     .select("table_name", "_cell.pos", "_cell.v"))
    per_value = _union(cells).groupBy("table_name", "pos", "v").agg(F.count(F.lit(1)).alias("_n"))
    per_col = per_value.groupBy("table_name", "pos").agg(
        F.sum("_n").alias("_rows"), F.sum(F.when(F.col("v").isNull(), F.col("_n"))).alias("_nulls"),
        F.count("v").alias("_distinct"), F.min(F.char_length("v")).alias("_minlen"),
        F.max(F.char_length("v")).alias("_maxlen"))
    # One row per declared column (83), so an empty table still reports its columns with zeros.
    meta = bronze.patients.sparkSession.createDataFrame(
        [(name, c.name, i + 1, c.kind, c.kind == "string")
         for name in TABLE_ORDER for i, c in enumerate(BRONZE[name].columns)],
        "table_name string, column_name string, column_position int, data_type string, _text boolean")
    # Each row gives one cell per column, so a column's value counts add up to the table's rows.
    joined = meta.join(per_col, (meta["table_name"] == per_col["table_name"])
                       & (meta["column_position"] == per_col["pos"]), "left")
    return joined.select(
        meta["table_name"], "column_name", "column_position", "data_type",
        F.coalesce("_rows", F.lit(0)).cast("long").alias("ROW_COUNT"),
        F.coalesce("_nulls", F.lit(0)).cast("long").alias("NULL_COUNT"),
        F.coalesce("_distinct", F.lit(0)).cast("long").alias("DISTINCT_COUNT"),
        F.when(F.col("_text"), F.col("_minlen")).cast("int").alias("MIN_LENGTH"),
        F.when(F.col("_text"), F.col("_maxlen")).cast("int").alias("MAX_LENGTH"))


def code_value_report(bronze: Layer) -> DataFrame:
    """Every raw marital, gender and visit-class value with its cleaned value and row count."""
    marital = bronze.patients.groupBy(F.col("MARITAL").alias("raw_value")).agg(F.count(F.lit(1)).alias("ROW_COUNT"))
    gender = bronze.patients.groupBy(F.col("GENDER").alias("raw_value")).agg(F.count(F.lit(1)).alias("ROW_COUNT"))
    klass = (bronze.encounters.groupBy(F.col("ENCOUNTERCLASS").alias("raw_value"))
             .agg(F.count(F.lit(1)).alias("ROW_COUNT")))
    return _union([
        marital.select(F.lit("MARITAL").alias("column_name"), "raw_value",
                       decode("raw_value", MARITAL_CODES).alias("cleaned_value"), "ROW_COUNT"),
        gender.select(F.lit("GENDER").alias("column_name"), "raw_value",
                      decode("raw_value", GENDER_CODES).alias("cleaned_value"), "ROW_COUNT"),
        klass.select(F.lit("ENCOUNTERCLASS").alias("column_name"), "raw_value",
                     sentence_case_or_na("raw_value").alias("cleaned_value"), "ROW_COUNT"),
    ])


REFERENCES = (
    ("encounters", "PATIENT", "patients"),
    ("encounters", "ORGANIZATION", "organizations"),
    ("encounters", "PAYER", "payers"),
    ("conditions", "PATIENT", "patients"),
    ("conditions", "ENCOUNTER", "encounters"),
)


def orphan_references(silver: Layer) -> DataFrame:
    """Per reference between silver tables: referencing rows, orphan rows and keys, NULL references."""
    parts = []
    for child, column, parent in REFERENCES:
        refs = silver[child].groupBy(id_key(column).alias("_key")).agg(F.count(F.lit(1)).alias("_n"))
        parents = silver[parent].select(id_key("Id").alias("_key")).distinct().withColumn("_found", F.lit(True))
        matched = refs.join(parents, "_key", "left")
        orphan = F.col("_key").isNotNull() & F.col("_found").isNull()
        parts.append(matched.agg(
            F.coalesce(F.sum(F.when(F.col("_key").isNotNull(), F.col("_n"))), F.lit(0)).alias("REFERENCING_ROWS"),
            F.coalesce(F.sum(F.when(orphan, F.col("_n"))), F.lit(0)).alias("ORPHAN_ROWS"),
            F.count(F.when(orphan, 1)).alias("ORPHAN_KEYS"),
            F.coalesce(F.sum(F.when(F.col("_key").isNull(), F.col("_n"))), F.lit(0)).alias("NULL_REFERENCES"))
            .select(F.lit(child).alias("child_table"), F.lit(column).alias("child_column"),
                    F.lit(parent).alias("parent_table"), "REFERENCING_ROWS", "ORPHAN_ROWS", "ORPHAN_KEYS",
                    "NULL_REFERENCES"))
    return _union(parts)


def silver_width_check(silver: Layer) -> DataFrame:
    """Cleaned text columns holding values longer than their declared silver width."""
    parts = []
    for name in TABLE_ORDER:
        texts = [c for c in SILVER[name].columns if c.kind == "string"]
        stats = silver[name].agg(*[F.count(F.when(F.char_length(c.name) > c.width, 1)).alias(f"_v{i}")
                                   for i, c in enumerate(texts)],
                                 *[F.max(F.char_length(c.name)).alias(f"_m{i}") for i, c in enumerate(texts)])
        per_col = F.explode(F.array(*[F.struct(F.lit(c.name).alias("column_name"), F.lit(c.width).alias("width"),
                                               F.col(f"_v{i}").alias("VIOLATING_ROWS"),
                                               F.col(f"_m{i}").alias("MAX_LENGTH"))
                                      for i, c in enumerate(texts)])).alias("_c")
        parts.append(stats.select(per_col).select(F.lit(name).alias("table_name"), "_c.*")
                     .filter(F.col("VIOLATING_ROWS") > 0))
    return _union(parts)


# ---------------------------------------------------------------------------- run functions

def run_bronze_row_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return bronze_row_counts(read_bronze(spark, tables_dir))


def run_bronze_preview(spark: SparkSession, tables_dir: str) -> DataFrame:
    return bronze_preview(read_bronze(spark, tables_dir).encounters)


def run_duplicate_rows_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return duplicate_rows_report(read_bronze(spark, tables_dir))


def run_duplicate_dimension_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    return duplicate_dimension_ids(silver_from(spark, tables_dir))


def run_silver_drop_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return silver_drop_report(read_bronze(spark, tables_dir))


def run_column_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return column_profile(read_bronze(spark, tables_dir))


def run_code_value_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return code_value_report(read_bronze(spark, tables_dir))


def run_orphan_references(spark: SparkSession, tables_dir: str) -> DataFrame:
    return orphan_references(silver_from(spark, tables_dir))


def run_silver_width_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    return silver_width_check(silver_from(spark, tables_dir))


# ---------------------------------------------------------------------------- reference SQL (DuckDB)

BRONZE_ROW_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, count(*) AS row_count FROM {t}" for t in TABLE_ORDER)

DUPLICATE_ROWS_REPORT_SQL = "\nUNION ALL\n".join(f"""
SELECT '{t}' AS table_name, coalesce(sum(n), 0) AS TOTAL_ROWS, count(*) AS DISTINCT_ROWS,
  coalesce(sum(n), 0) - count(*) AS SURPLUS_ROWS, count(*) FILTER (WHERE n > 1) AS REPEATED_GROUPS
FROM (SELECT count(*) AS n FROM {t} GROUP BY ALL)""".replace("GROUP BY ALL", "GROUP BY " + ", ".join(
    f'"{c}"' for c in BRONZE[t].names)) for t in TABLE_ORDER)

SILVER_DROP_REPORT_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{k}' AS key_column, count(*) FILTER (WHERE \"{k}\" IS NULL) AS NULL_ROWS, "
    f"count(*) AS TABLE_ROWS, count(*) FILTER (WHERE "
    + " OR ".join(f'"{r}" IS NULL' for r in BRONZE[t].required) + f") AS DROPPED_ROWS FROM {t}"
    for t in TABLE_ORDER for k in BRONZE[t].required)

CODE_VALUE_REPORT_SQL = """
SELECT 'MARITAL' AS column_name, MARITAL AS raw_value,
  CASE upper(trim(MARITAL, ' ')) WHEN 'M' THEN 'Married' WHEN 'D' THEN 'Divorced' WHEN 'S' THEN 'Single'
    WHEN 'W' THEN 'Widowed' ELSE 'n/a' END AS cleaned_value, count(*) AS ROW_COUNT
FROM patients GROUP BY ALL
UNION ALL
SELECT 'GENDER', GENDER, CASE upper(trim(GENDER, ' ')) WHEN 'F' THEN 'Female' WHEN 'M' THEN 'Male' ELSE 'n/a' END,
  count(*) FROM patients GROUP BY ALL
UNION ALL
SELECT 'ENCOUNTERCLASS', ENCOUNTERCLASS,
  CASE WHEN ENCOUNTERCLASS IS NULL OR trim(ENCOUNTERCLASS, ' ') = '' THEN 'n/a'
    ELSE upper(left(trim(ENCOUNTERCLASS, ' '), 1)) || lower(substr(trim(ENCOUNTERCLASS, ' '), 2)) END,
  count(*) FROM encounters GROUP BY ALL
"""

ORPHAN_REFERENCES_SQL = SILVER_TABLES_SQL + "\n" + "\nUNION ALL\n".join(f"""
SELECT '{child}' AS child_table, '{col}' AS child_column, '{parent}' AS parent_table,
  count(c.k) AS REFERENCING_ROWS,
  count(*) FILTER (WHERE c.k IS NOT NULL AND c.k NOT IN (SELECT lower(rtrim(Id, ' ')) FROM silver_{parent}
                                                         WHERE Id IS NOT NULL)) AS ORPHAN_ROWS,
  count(DISTINCT c.k) FILTER (WHERE c.k IS NOT NULL AND c.k NOT IN (SELECT lower(rtrim(Id, ' ')) FROM silver_{parent}
                                                         WHERE Id IS NOT NULL)) AS ORPHAN_KEYS,
  count(*) FILTER (WHERE c.k IS NULL) AS NULL_REFERENCES
FROM (SELECT lower(rtrim({col}, ' ')) AS k FROM silver_{child}) c""" for child, col, parent in REFERENCES)

DUPLICATE_DIMENSION_IDS_SQL = SILVER_TABLES_SQL + "\n" + "\nUNION ALL\n".join(f"""
SELECT '{t}' AS table_name, k AS ID_KEY, sum(n) AS ROW_COUNT, count(*) AS DISTINCT_VERSIONS
FROM (SELECT lower(rtrim(Id, ' ')) AS k, count(*) AS n FROM silver_{t} GROUP BY k, {", ".join(
    c for c in SILVER[t].names if c != "dwh_create_date")})
GROUP BY k HAVING sum(n) >= 2""" for t in ("patients", "organizations", "payers"))

SILVER_WIDTH_CHECK_SQL = SILVER_TABLES_SQL + "\nSELECT * FROM (\n" + "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c.name}' AS column_name, {c.width} AS width, "
    f"count(*) FILTER (WHERE length({c.name}) > {c.width}) AS VIOLATING_ROWS, "
    f"CAST(max(length({c.name})) AS INTEGER) AS MAX_LENGTH FROM silver_{t}"
    for t in TABLE_ORDER for c in SILVER[t].columns if c.kind == "string") + "\n) WHERE VIOLATING_ROWS > 0"

COLUMN_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c.name}' AS column_name, {i + 1} AS column_position, '{c.kind}' AS data_type, "
    f"count(*) AS ROW_COUNT, count(*) - count(\"{c.name}\") AS NULL_COUNT, count(DISTINCT \"{c.name}\") AS DISTINCT_COUNT, "
    + (f"CAST(min(length(\"{c.name}\")) AS INTEGER) AS MIN_LENGTH, CAST(max(length(\"{c.name}\")) AS INTEGER) AS MAX_LENGTH "
       if c.kind == "string" else "CAST(NULL AS INTEGER) AS MIN_LENGTH, CAST(NULL AS INTEGER) AS MAX_LENGTH ")
    + f"FROM {t}"
    for t in TABLE_ORDER for i, c in enumerate(BRONZE[t].columns))
