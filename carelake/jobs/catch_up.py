"""Bring a warehouse up to date from all delivery folders at once.

The outcome equals loading every delivery in order of folder name, each as `refresh` does it:
bronze tables up to the first failed file, then, if no file failed, silver tables up to the
first one with a text over its width.  A later delivery replaces a table whole, so all
deliveries are parsed and judged together, and only the rows of the last one that reaches a
table are written to it.  The number of Spark jobs doesn't grow with the deliveries.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carelake.jobs.loads import MAX_REJECTS, read_staged, rejects_of_run, stage_file, table_row_counts
from carelake.jobs.storage import Warehouse, new_run_id
from carelake.operators.cleaning import CLEANERS
from carelake.schemas import BRONZE, SILVER, TABLE_ORDER, TableSpec
from carelake.sources.exports import delivery_of, lines_of_kind

OUTCOMES_SCHEMA = ("delivery string, layer string, table_name string, status string, rows_in bigint, rows_out bigint, "
                   "error struct<class: string, state: string, message: string>")


def _too_wide(spec: TableSpec) -> Column:
    """True where a text of the row exceeds its column."""
    checks = [F.coalesce(F.char_length(c.name) > c.width, F.lit(False)) for c in spec.columns if c.kind == "string"]
    return F.array_contains(F.array(*checks), True)


def _judged_files(wh: Warehouse, staged: dict[str, str], files: DataFrame) -> DataFrame:
    """A row per delivery and table: whether its file is there, and its rows read, rejected, cleaned and too wide."""
    counts = None
    for kind, path in staged.items():
        rows = read_staged(wh, path, kind)
        read = rows.groupBy("file_name").agg(F.count_if(F.col("verdict") != "header").alias("rows_read"),
                                             F.count_if(F.col("verdict") == "rejected").alias("rows_rejected"))
        cleaned = (CLEANERS[kind](rows.where("verdict = 'accepted'"), keep=("file_name",)).groupBy("file_name")
                   .agg(F.count(F.lit(1)).alias("rows_cleaned"), F.count_if(_too_wide(SILVER[kind])).alias("rows_too_wide")))
        own = read.join(cleaned, "file_name", "left")
        counts = own if counts is None else counts.unionByName(own)
    present = files.select("file_name", F.lit(True).alias("present"))
    wanted = files.select(delivery_of(F.col("file_name")).alias("delivery")).distinct().select(
        "delivery", F.posexplode(F.array(*map(F.lit, TABLE_ORDER))).alias("place", "table_name"))
    wanted = wanted.withColumn("file_name", F.concat("delivery", F.lit("/"), "table_name", F.lit(".csv")))
    return (wanted.join(present, "file_name", "left").join(counts, "file_name", "left")
            .fillna(0, ["rows_read", "rows_rejected", "rows_cleaned", "rows_too_wide"]).fillna(False, ["present"]))


def _error(condition: str, state: str, message: Column) -> Column:
    return F.struct(F.lit(condition).alias("class"), F.lit(state).alias("state"), message.alias("message"))


def _outcomes(judged: DataFrame, max_rejects: int) -> DataFrame:
    """A row per delivery, layer and table: status, rows in and out, and the error of a failed one."""
    name = F.col("file_name")
    bronze = (F.when(~F.col("present"), _error("MISSING_FILE", "58030", F.concat(name, F.lit(" was not delivered"))))
              .when(F.col("rows_rejected") > max_rejects, _error("TOO_MANY_REJECTS", "22000", F.format_string(
                  f"%s has %d rejected lines (limit {max_rejects})", name, "rows_rejected"))))
    silver = F.when(F.col("rows_too_wide") > 0, _error("VALUE_TOO_LONG", "22001", F.format_string(
        "silver %s: %d rows with values longer than the column width", "table_name", "rows_too_wide")))
    first = judged.withColumn("bronze_error", bronze).withColumn("silver_error", silver)
    stops = first.groupBy("delivery").agg(
        F.coalesce(F.min(F.when(F.col("bronze_error").isNotNull(), F.col("place"))), F.lit(len(TABLE_ORDER))).alias("bronze_stop"),
        F.coalesce(F.min(F.when(F.col("silver_error").isNotNull(), F.col("place"))), F.lit(len(TABLE_ORDER))).alias("silver_stop"))
    # Silver isn't started after a failed file.
    stops = stops.withColumn("silver_stop", F.when(F.col("bronze_stop") < len(TABLE_ORDER), -1).otherwise(F.col("silver_stop")))
    accepted = F.col("rows_read") - F.col("rows_rejected")
    layers = []
    for layer, rows_in, rows_out in (("bronze", F.when(F.col("present"), F.col("rows_read")), accepted),
                                     ("silver", accepted, F.col("rows_cleaned"))):
        stop, reached = F.col(f"{layer}_stop"), F.col("place") <= F.col(f"{layer}_stop")
        failed = F.col("place") == stop
        layers.append(first.join(stops, "delivery").select(
            "delivery", F.lit(layer).alias("layer"), "table_name",
            F.when(failed, "failed").when(reached, "loaded").otherwise("skipped").alias("status"),
            F.when(reached, rows_in).alias("rows_in"),
            F.when(failed, F.lit(0).cast("long")).when(reached, rows_out).alias("rows_out"),
            F.when(failed, F.col(f"{layer}_error")).alias("error")))
    return layers[0].unionByName(layers[1])


def read_outcomes(wh: Warehouse, run_id: str) -> DataFrame:
    """How a run of `catch_up` went: a row per delivery, layer and table."""
    return wh.spark.read.schema(OUTCOMES_SCHEMA).parquet(wh.staging_path(run_id, "outcomes"))


def silver_versions(wh: Warehouse, run_id: str, kind: str) -> DataFrame:
    """The rows of every delivery that a run of `catch_up` loaded into a silver table, also of those replaced since."""
    loaded = read_outcomes(wh, run_id).where((F.col("layer") == "silver") & (F.col("table_name") == kind) & (F.col("status") == "loaded"))
    rows = read_staged(wh, wh.staging_path(run_id, f"bronze/{kind}"), kind).where("verdict = 'accepted'")
    rows = rows.withColumn("delivery", delivery_of(F.col("file_name")))
    return CLEANERS[kind](rows, keep=("delivery",)).join(F.broadcast(loaded.select("delivery")), "delivery", "left_semi")


def catch_up(wh: Warehouse, files: DataFrame, lines: DataFrame, *, loaded_at: dt.datetime | None = None,
             run_id: str | None = None, max_rejects: int = MAX_REJECTS) -> DataFrame:
    """Load all deliveries into `wh`; returns the delivery and the number of rows that each table then holds.

    `files` names every delivered file (file_name), also empty ones; `lines` are their numbered lines.
    Rejected lines and an audit row per delivery, layer and table are kept; the audit's run is the
    delivery's folder after this run's id, so `refresh_history` lists each delivery with its failed table.
    """
    run_id, started = run_id or new_run_id(), dt.datetime.now()
    staged = {kind: stage_file(wh, lines_of_kind(lines, kind), kind, run_id)[0] for kind in TABLE_ORDER}
    for kind, path in staged.items():
        wh.append("ops", "export_rejects", rejects_of_run(wh, path, kind, run_id))
    path = wh.staging_path(run_id, "outcomes")
    outcomes = _outcomes(_judged_files(wh, staged, files), max_rejects)
    outcomes.write.mode("errorifexists").parquet(path)
    outcomes = read_outcomes(wh, run_id)
    latest = {(r["layer"], r["table_name"]): r["delivery"] for r in  # ten rows at most
              outcomes.where("status = 'loaded'").groupBy("layer", "table_name").agg(F.max("delivery").alias("delivery")).collect()}
    for layer in ("bronze", "silver"):
        for kind in TABLE_ORDER:
            delivery = latest.get((layer, kind))
            if delivery is not None:
                rows = read_staged(wh, staged[kind], kind).where(
                    (F.col("verdict") == "accepted") & (F.col("file_name") == f"{delivery}/{kind}.csv"))
                rows = rows.select(BRONZE[kind].names) if layer == "bronze" else CLEANERS[kind](rows, loaded_at)
                version = wh.version_path(layer, kind, run_id)
                rows.write.mode("errorifexists").parquet(version)
                wh.point_table(layer, kind, version)
            own = outcomes.where((F.col("layer") == layer) & (F.col("table_name") == kind))
            seconds = F.when(F.col("status") == "skipped", 0.0).otherwise((dt.datetime.now() - started).total_seconds())
            wh.append("ops", "load_audit", own.select(
                F.concat(F.lit(f"{run_id}/"), "delivery").alias("run_id"), "layer", "table_name", "status", "rows_in", "rows_out",
                F.lit(started.isoformat(sep=" ")).cast("timestamp_ntz").alias("started_at"), seconds.alias("seconds"),
                F.col("error.class").alias("error_class"), F.col("error.state").alias("sql_state"),
                F.col("error.message").alias("error_message")))
    held = wh.spark.createDataFrame([(layer, kind, latest.get((layer, kind))) for layer in ("bronze", "silver") for kind in TABLE_ORDER],
                                    "layer string, table_name string, delivery string")
    return held.join(table_row_counts(wh), ["layer", "table_name"]).select("layer", "table_name", "delivery", "row_count")
