"""Bronze and silver refresh jobs with validation, audit and stop-at-first-failure.

load_bronze(delivery): for each file of a delivery, in table order, parse
the lines (built-in expressions, all tasks), write the verdict of every line
once to a staging folder partitioned by verdict while an Observation counts
the verdicts, and - when
the file exists and has at most `max_rejects` rejected lines - point the
bronze table at the accepted rows.  Rejected lines are appended to the
rejects table either way, and one audit row per file is appended.  The first
failed file stops the load: later files are skipped, the audit is written,
then BronzeLoadFailed is raised carrying the per-file report.

load_silver(): clean each bronze table into a new version folder while an
Observation counts the rows in and out and measures every text column;
only when every value fits its declared width is the silver table pointed
at the new folder.  Same audit and stop rule.
"""

from __future__ import annotations

import datetime as dt
import time

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from carelake.jobs.storage import AUDIT_SCHEMA, Warehouse, new_run_id
from carelake.operators.cleaning import CLEANERS
from carelake.schemas import BRONZE, SILVER, TABLE_ORDER
from carelake.sources.exports import delivery_of, lines_of_kind, parse_lines

MAX_REJECTS = 10

FILE_REPORT_SCHEMA = ("table_name string, status string, rows_read bigint, rows_loaded bigint, "
                      "rows_rejected bigint")
SILVER_REPORT_SCHEMA = "table_name string, status string, rows_in bigint, rows_out bigint"
BULK_REPORT_SCHEMA = ("file_name string, table_name string, status string, rows_read bigint, "
                      "rows_loaded bigint, rows_rejected bigint")


class LoadFailed(RuntimeError):
    """A refresh stopped at a failed table; `report` holds the per-table outcome rows."""

    def __init__(self, message: str, report: DataFrame, run_id: str):
        super().__init__(message)
        self.report = report
        self.run_id = run_id


class BronzeLoadFailed(LoadFailed):
    pass


class SilverLoadFailed(LoadFailed):
    pass


class _Step:
    """Times one table load and turns its outcome into an audit row."""

    def __init__(self, run_id: str, layer: str, table: str):
        self.run_id, self.layer, self.table = run_id, layer, table
        self.started_at = dt.datetime.now().replace(tzinfo=None)
        self._t0 = time.monotonic()

    def elapsed(self) -> float:
        return max(0.0, time.monotonic() - self._t0)

    def audit_row(self, status: str, rows_in, rows_out, error: tuple | None = None) -> tuple:
        error_class, sql_state, message = error or (None, None, None)
        seconds = 0.0 if status == "skipped" else self.elapsed()
        return (self.run_id, self.layer, self.table, status, rows_in, rows_out, self.started_at,
                float(seconds), error_class, sql_state, message)


def _error_of(exc: Exception) -> tuple:
    if isinstance(exc, PySparkException):
        return (exc.getCondition() or type(exc).__name__, exc.getSqlState(), str(exc) or type(exc).__name__)
    return (type(exc).__name__, None, str(exc) or type(exc).__name__)


def _write_audit(wh: Warehouse, rows: list[tuple]) -> None:
    wh.append("ops", "load_audit", wh.spark.createDataFrame(rows, AUDIT_SCHEMA))


# ---------------------------------------------------------------------------- bronze

def stage_file(wh: Warehouse, lines: DataFrame, kind: str, run_id: str) -> tuple[str, dict]:
    """Parse one kind of file into a verdict-partitioned staging folder; return it and its counts.

    The counts are observed while the staging folder is written, so no second pass is needed.
    """
    spec = BRONZE[kind]
    parsed = parse_lines(lines, spec)
    verdict = (F.when(F.col("is_header"), "header").when(F.col("is_accepted"), "accepted")
               .otherwise("rejected"))
    seen = Observation(f"stage_{kind}_{run_id}")
    path = wh.staging_path(run_id, f"bronze/{kind}")
    staged = parsed.select("file_name", "line_no", F.when(~F.col("is_accepted"), F.col("line")).alias("line"),
                           "reason", "column_name", *spec.names, verdict.alias("verdict"))
    (staged.observe(seen, *[F.count(F.when(F.col("verdict") == v, 1)).alias(v)
                            for v in ("header", "accepted", "rejected")])
     .write.partitionBy("verdict").mode("errorifexists").parquet(path))
    return path, {v: n for v, n in seen.get.items() if n}


def read_staged(wh: Warehouse, path: str, kind: str) -> DataFrame:
    """A staging folder written by stage_file (empty when the file had no lines)."""
    schema = (f"file_name string, line_no int, line string, reason string, column_name string, "
              f"{BRONZE[kind].ddl()}, verdict string")
    return wh.spark.read.schema(schema).parquet(path)


def _empty_version(wh: Warehouse, layer: str, name: str, run_id: str) -> str:
    spec = BRONZE[name] if layer == "bronze" else SILVER[name]
    path = wh.version_path(layer, name, run_id)
    wh.spark.createDataFrame([], spec.schema).write.mode("errorifexists").parquet(path)
    return path


def load_bronze(wh: Warehouse, export_lines: DataFrame, delivery: str, *, files: DataFrame | None = None,
                run_id: str | None = None, max_rejects: int = MAX_REJECTS) -> DataFrame:
    """Refresh the five bronze tables from one delivery folder; returns the per-file report.

    `files` names the delivered files (file_name), so that an empty one, which has no lines, loads as an
    empty table.  Without it a file without lines counts as not delivered.
    """
    run_id = run_id or new_run_id()
    delivery = delivery.rstrip("/")
    names = {kind: f"{delivery}/{kind}.csv" for kind in TABLE_ORDER}
    delivered = set() if files is None else {
        r["file_name"] for r in files.where(F.col("file_name").isin(*names.values())).distinct().collect()}
    report, failed = [], None
    for kind in TABLE_ORDER:
        step = _Step(run_id, "bronze", kind)
        if failed:
            report.append((kind, "skipped", None, None, None))
            _write_audit(wh, [step.audit_row("skipped", None, None)])
            continue
        try:
            file_lines = export_lines.filter(F.col("file_name") == names[kind])
            staged, counts = stage_file(wh, file_lines, kind, run_id)
            total = sum(counts.values())
            read, rejected = counts.get("accepted", 0) + counts.get("rejected", 0), counts.get("rejected", 0)
            if rejected:
                wh.append("ops", "export_rejects", rejects_of_run(wh, staged, kind, run_id))
            if total == 0 and names[kind] not in delivered:
                failed = ("MISSING_FILE", "58030", f"{names[kind]} was not delivered")
                report.append((kind, "failed", None, 0, None))
                outcome = step.audit_row("failed", None, 0, failed)
            elif rejected > max_rejects:
                failed = ("TOO_MANY_REJECTS", "22000",
                          f"{names[kind]} has {rejected} rejected lines (limit {max_rejects})")
                report.append((kind, "failed", read, 0, rejected))
                outcome = step.audit_row("failed", read, 0, failed)
            else:
                loaded = read - rejected
                path = f"{staged}/verdict=accepted" if loaded else _empty_version(wh, "bronze", kind, run_id)
                wh.point_table("bronze", kind, path)
                report.append((kind, "loaded", read, loaded, rejected))
                outcome = step.audit_row("loaded", read, loaded)
        except Exception as exc:  # recorded in the audit, then re-raised below
            failed = _error_of(exc)
            report.append((kind, "failed", None, 0, None))
            outcome = step.audit_row("failed", None, 0, failed)
        _write_audit(wh, [outcome])
    result = wh.spark.createDataFrame(report, FILE_REPORT_SCHEMA)
    if failed:
        raise BronzeLoadFailed(f"bronze load of {delivery} failed: {failed[2]}", result, run_id)
    return result


# ---------------------------------------------------------------------------- silver

def _length_checks(spec) -> list:
    """Observed metrics: rows, and per text column the number of values over its width."""
    out = [F.count(F.lit(1)).alias("rows_out")]
    for c in spec.columns:
        if c.kind == "string":
            out.append(F.sum(F.when(F.char_length(c.name) > c.width, 1).otherwise(0)).alias(c.name))
    return out


def load_silver(wh: Warehouse, bronze: dict[str, DataFrame] | None = None, *,
                loaded_at: dt.datetime | None = None, run_id: str | None = None) -> DataFrame:
    """Rebuild the five silver tables from bronze (the stored bronze tables unless given)."""
    run_id = run_id or new_run_id()
    loaded_at = loaded_at or dt.datetime.now().replace(tzinfo=None, microsecond=0)
    report, failed = [], None
    for name in TABLE_ORDER:
        step = _Step(run_id, "silver", name)
        if failed:
            report.append((name, "skipped", None, None))
            _write_audit(wh, [step.audit_row("skipped", None, None)])
            continue
        rows_in = None
        try:
            source = bronze[name] if bronze is not None else wh.read("bronze", name)
            seen_in, seen_out = Observation(f"in_{name}_{run_id}"), Observation(f"out_{name}_{run_id}")
            cleaned = CLEANERS[name](source.observe(seen_in, F.count(F.lit(1)).alias("rows_in")), loaded_at)
            cleaned = cleaned.observe(seen_out, *_length_checks(SILVER[name]))
            path = wh.version_path("silver", name, run_id)
            cleaned.write.mode("errorifexists").parquet(path)
            rows_in = seen_in.get["rows_in"]
            metrics = seen_out.get
            too_long = {c: v for c, v in metrics.items() if c != "rows_out" and v}
            if too_long:
                failed = ("VALUE_TOO_LONG", "22001",
                          f"silver {name}: values longer than the column width in "
                          + ", ".join(f"{c} ({v} rows)" for c, v in sorted(too_long.items())))
                report.append((name, "failed", rows_in, 0))
                _write_audit(wh, [step.audit_row("failed", rows_in, 0, failed)])
                continue
            wh.point_table("silver", name, path)
            report.append((name, "loaded", rows_in, metrics["rows_out"]))
            outcome = step.audit_row("loaded", rows_in, metrics["rows_out"])
        except Exception as exc:  # recorded in the audit, then re-raised below
            failed = _error_of(exc)
            report.append((name, "failed", rows_in, 0))
            outcome = step.audit_row("failed", rows_in, 0, failed)
        _write_audit(wh, [outcome])
    result = wh.spark.createDataFrame(report, SILVER_REPORT_SCHEMA)
    if failed:
        raise SilverLoadFailed(f"silver load failed: {failed[2]}", result, run_id)
    return result


# ---------------------------------------------------------------------------- refresh

def refresh(wh: Warehouse, export_lines: DataFrame, delivery: str, *, files: DataFrame | None = None,
            loaded_at: dt.datetime | None = None, run_id: str | None = None) -> DataFrame:
    """Bronze load of one delivery, then (if no file failed) the silver load.

    Returns ten rows (layer, table_name, status, row_count); raises LoadFailed
    carrying them when a table failed.  `files` is as in `load_bronze`.  Gold views read silver directly.
    """
    run_id = run_id or new_run_id()
    error = None
    try:
        bronze = load_bronze(wh, export_lines, delivery, files=files, run_id=run_id)
    except BronzeLoadFailed as exc:
        bronze, error = exc.report, exc
        skipped = [(_Step(run_id, "silver", n).audit_row("skipped", None, None)) for n in TABLE_ORDER]
        _write_audit(wh, skipped)
        silver = wh.spark.createDataFrame([(n, "skipped", None, None) for n in TABLE_ORDER],
                                          SILVER_REPORT_SCHEMA)
    if error is None:
        try:
            silver = load_silver(wh, loaded_at=loaded_at, run_id=run_id)
        except SilverLoadFailed as exc:
            silver, error = exc.report, exc
    counts = table_row_counts(wh)
    statuses = (bronze.select(F.lit("bronze").alias("layer"), "table_name", "status")
                .unionByName(silver.select(F.lit("silver").alias("layer"), "table_name", "status")))
    result = statuses.join(counts, ["layer", "table_name"], "left").select(
        "layer", "table_name", "status", "row_count")
    result = wh.spark.createDataFrame(result.collect(), result.schema)
    if error is not None:
        raise LoadFailed(str(error), result, run_id)
    return result


def table_row_counts(wh: Warehouse) -> DataFrame:
    """(layer, table_name, row_count) of the ten bronze and silver tables, in one job."""
    parts = [wh.read(layer, name).select(F.lit(layer).alias("layer"), F.lit(name).alias("table_name"))
             for layer in ("bronze", "silver") for name in TABLE_ORDER]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.groupBy("layer", "table_name").agg(F.count(F.lit(1)).alias("row_count")).unionByName(
        _zero_counts(wh)).groupBy("layer", "table_name").agg(F.sum("row_count").alias("row_count"))


def _zero_counts(wh: Warehouse) -> DataFrame:
    return wh.spark.createDataFrame([(layer, name, 0) for layer in ("bronze", "silver") for name in TABLE_ORDER],
                                    "layer string, table_name string, row_count bigint")


def refresh_report(wh: Warehouse, export_lines: DataFrame, delivery: str, **kw) -> DataFrame:
    """refresh() that returns its ten rows whether or not a table failed (the audit holds the error)."""
    try:
        return refresh(wh, export_lines, delivery, **kw)
    except LoadFailed as exc:
        return exc.report


def refresh_twice(wh: Warehouse, first_lines: DataFrame, second_lines: DataFrame, delivery: str, *,
                  loaded_at: dt.datetime | None = None) -> DataFrame:
    """Refresh from `first_lines`, then again from `second_lines` (a rerun after a stop).

    Returns layer, table_name, status_first, status_second, row_count (after the second run).
    """
    first = refresh_report(wh, first_lines, delivery, loaded_at=loaded_at)
    second = refresh_report(wh, second_lines, delivery, loaded_at=loaded_at)
    out = (first.select("layer", "table_name", F.col("status").alias("status_first"))
           .join(second.select("layer", "table_name", F.col("status").alias("status_second"), "row_count"),
                 ["layer", "table_name"]))
    return out.select("layer", "table_name", "status_first", "status_second", "row_count")


def audit_of_run(wh: Warehouse, run_id: str) -> DataFrame:
    return wh.read("ops", "load_audit").filter(F.col("run_id") == run_id)


def delivery_outcomes(export_lines: DataFrame, max_rejects: int = MAX_REJECTS) -> DataFrame:
    """Per delivery folder, whether a bronze load of it would pass, and else the first table that fails.

    All deliveries are parsed in one query.  rows_read and rows_rejected cover all five files; a file fails
    when it is missing or has more than `max_rejects` rejected lines.
    """
    files = None
    for kind in TABLE_ORDER:
        data = ~F.col("is_header")
        own = (parse_lines(lines_of_kind(export_lines, kind), BRONZE[kind]).groupBy("file_name")
               .agg(F.count_if(data).alias("read"), F.count_if(data & ~F.col("is_accepted")).alias("rejected"))
               .withColumn("table_name", F.lit(kind)))
        files = own if files is None else files.unionByName(own)
    failed = F.coalesce(*[F.when(F.coalesce(F.max(F.when(F.col("table_name") == kind, F.col("rejected"))),
                                            F.lit(max_rejects + 1)) > max_rejects, kind) for kind in TABLE_ORDER])
    out = files.groupBy(delivery_of(F.col("file_name")).alias("delivery")).agg(
        failed.alias("failed_table"), F.sum("read").alias("rows_read"), F.sum("rejected").alias("rows_rejected"))
    return out.select("delivery", F.when(F.col("failed_table").isNull(), "loaded").otherwise("failed").alias("outcome"),
                      "failed_table", "rows_read", "rows_rejected")


# ---------------------------------------------------------------------------- bulk load

def bulk_load_bronze(wh: Warehouse, export_lines: DataFrame, *, run_id: str | None = None,
                     max_rejects: int = MAX_REJECTS) -> DataFrame:
    """Load every delivered file of each kind into the five bronze tables at once.

    Files with more than `max_rejects` rejected lines contribute nothing.
    Returns one row per file.
    """
    run_id = run_id or new_run_id()
    reports = []
    for kind in TABLE_ORDER:
        step = _Step(run_id, "bronze", kind)
        kind_lines = export_lines.filter(F.col("file_name").endswith(f"/{kind}.csv"))
        try:
            reports.append(_bulk_load_kind(wh, kind_lines, kind, step, max_rejects))
        except Exception as exc:
            _write_audit(wh, [step.audit_row("failed", None, 0, _error_of(exc))])
            raise
    out = reports[0]
    for r in reports[1:]:
        out = out.unionByName(r)
    return out


def _bulk_load_kind(wh: Warehouse, kind_lines: DataFrame, kind: str, step: _Step, max_rejects: int) -> DataFrame:
    """Load all delivered files of one kind; returns the stored report, one row per file."""
    staged, _ = stage_file(wh, kind_lines, kind, step.run_id)
    per_file = (read_staged(wh, staged, kind).groupBy("file_name").agg(
        F.count(F.when(F.col("verdict") != "header", 1)).alias("rows_read"),
        F.count(F.when(F.col("verdict") == "rejected", 1)).alias("rows_rejected")))
    per_file = per_file.select(
        "file_name", F.lit(kind).alias("table_name"),
        F.when(F.col("rows_rejected") > max_rejects, "failed").otherwise("loaded").alias("status"),
        "rows_read",
        F.when(F.col("rows_rejected") > max_rejects, F.lit(0).cast("long"))
        .otherwise(F.col("rows_read") - F.col("rows_rejected")).alias("rows_loaded"),
        "rows_rejected")
    counted = wh.staging_path(step.run_id, f"counts/{kind}")
    per_file.write.mode("errorifexists").parquet(counted)
    per_file = wh.spark.read.schema(per_file.schema).parquet(counted)
    failed_files = per_file.filter(F.col("status") == "failed").select("file_name")
    accepted = read_staged(wh, staged, kind).filter(F.col("verdict") == "accepted")
    kept = accepted.join(failed_files, "file_name", "left_anti").select(*BRONZE[kind].names)
    path = wh.version_path("bronze", kind, step.run_id)
    kept.write.mode("errorifexists").parquet(path)
    wh.point_table("bronze", kind, path)
    wh.append("ops", "export_rejects", rejects_of_run(wh, staged, kind, step.run_id))
    wh.append("ops", "load_audit", _file_audit_rows(per_file, step, max_rejects))
    return per_file


def _file_audit_rows(per_file: DataFrame, step: _Step, max_rejects: int) -> DataFrame:
    """One audit row per delivered file of a bulk load (the file name is in the error text when it failed)."""
    failed = F.col("status") == "failed"
    seconds = step.elapsed()
    return per_file.select(
        F.lit(step.run_id).alias("run_id"), F.lit("bronze").alias("layer"), "table_name", "status",
        F.col("rows_read").alias("rows_in"), F.col("rows_loaded").alias("rows_out"),
        F.lit(step.started_at).cast("timestamp_ntz").alias("started_at"), F.lit(seconds).alias("seconds"),
        F.when(failed, F.lit("TOO_MANY_REJECTS")).alias("error_class"),
        F.when(failed, F.lit("22000")).alias("sql_state"),
        F.when(failed, F.format_string(f"%s has %d rejected lines (limit {max_rejects})",
                                       F.col("file_name"), F.col("rows_rejected"))).alias("error_message"))


def rejects_of_run(wh: Warehouse, staged: str, kind: str, run_id: str) -> DataFrame:
    return (read_staged(wh, staged, kind).filter(F.col("verdict") == "rejected")
            .select(F.lit(run_id).alias("run_id"), "file_name", "line_no", "line", "reason", "column_name"))


# ---------------------------------------------------------------------------- quarantine

def quarantine_export_rejects(wh: Warehouse, export_lines: DataFrame, *, run_id: str | None = None) -> DataFrame:
    """Append every rejected delivered line (all five kinds) to the rejects table; return this run's rows."""
    from carelake.sources.exports import export_rejects

    run_id = run_id or new_run_id()
    wh.append("ops", "export_rejects", export_rejects(export_lines).select(F.lit(run_id).alias("run_id"), "*"))
    return (wh.read("ops", "export_rejects").filter(F.col("run_id") == run_id)
            .select("file_name", "line_no", "line", "reason", "column_name"))


# ---------------------------------------------------------------------------- history

def refresh_history(wh: Warehouse) -> DataFrame:
    """One row per load run in the audit table: when it ran, its outcome and the rows it left per layer.

    outcome is 'failed' when any table failed, else 'loaded'; failed_table names the failed
    table as layer.table_name.
    """
    audit = wh.read("ops", "load_audit")
    finished = F.col("started_at") + F.make_dt_interval(secs=F.col("seconds").cast("decimal(18,6)"))
    failed = F.col("status") == "failed"
    return (audit.groupBy("run_id").agg(
        F.min("started_at").alias("started_at"),
        F.max(finished).alias("finished_at"),
        F.when(F.max(failed.cast("int")) == 1, "failed").otherwise("loaded").alias("outcome"),
        F.min(F.when(failed, F.concat_ws(".", "layer", "table_name"))).alias("failed_table"),
        F.count(F.when((F.col("layer") == "bronze") & (F.col("status") == "loaded"), 1)).alias("bronze_tables_loaded"),
        F.count(F.when((F.col("layer") == "silver") & (F.col("status") == "loaded"), 1)).alias("silver_tables_loaded"),
        F.sum(F.when((F.col("layer") == "bronze") & (F.col("status") == "loaded"), F.col("rows_out")))
        .alias("bronze_rows_loaded"),
        F.sum(F.when((F.col("layer") == "silver") & (F.col("status") == "loaded"), F.col("rows_out")))
        .alias("silver_rows_loaded")))
