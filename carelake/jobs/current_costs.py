"""Keep the cost report current after every delivery, and remember how each delivery moved it.

The report's inputs are kept as sums per visit class, month, payer id and facility id, with the names of
payers and facilities beside them.  After a silver load the new sums are held against the kept ones, and
only what differs goes on: changed sums under the new names, and the sums of renamed payers and facilities
from their old names to their new ones.  The stored report then takes these changes up.  One update takes
up any number of deliveries, each compared with what was held before it.

An update writes all its parts to a folder of its own and counts once its row is in `costs_updates`, so an
interrupted one leaves no trace in the results and can simply be run again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carelake.functions import cents, id_key, month_label
from carelake.jobs.catch_up import read_outcomes, silver_versions
from carelake.jobs.storage import Warehouse, new_run_id
from carelake.operators import measures as M
from carelake.plans.gold import COST_KEYS

UPDATES_SCHEMA = "update_no bigint, delivery string, path string"
_GROUP = ("ENCOUNTERCLASS", "ENCOUNTER_MONTH", "payer", "organization")
_VERSIONED = {"visits": "encounters", "payer": "payers", "organization": "organizations"}
_BEFORE = ""  # the version held before the first delivery of an update
_SUMS = (*M.PARTIALS, "_unc_n")
_LONGS = ", ".join(f"{c} bigint" for c in _SUMS)
_PARTS = {
    "sums": "ENCOUNTERCLASS string, ENCOUNTER_MONTH string, payer string, organization string, " + _LONGS,
    "names": "kind string, id string, name string, times bigint",
    "report": ", ".join(f"{k} string" for k in COST_KEYS) + ", " + _LONGS,
    "changes": "DELIVERY string, " + ", ".join(f"{k} string" for k in COST_KEYS) + ", " + _LONGS,
}


def _some_left() -> Column:
    return F.greatest(*[F.abs(F.col(c)) for c in _SUMS]) > 0


def _times(factor: Column) -> list[Column]:
    return [(F.col(c) * factor).alias(c) for c in _SUMS]


def _added_up(rows: DataFrame, *keys: str) -> DataFrame:
    return rows.groupBy(*keys).agg(*[F.sum(c).alias(c) for c in _SUMS]).where(_some_left())


def visit_sums(encounters: DataFrame, *keys: str) -> DataFrame:
    """Sums of all visits per class, month, payer id and facility id, and per `keys`."""
    both = F.count(cents("TOTAL_CLAIM_COST") - cents("PAYER_COVERAGE")).alias("_unc_n")
    sums = encounters.groupBy(*keys, "ENCOUNTERCLASS", month_label(F.col("START")).alias("ENCOUNTER_MONTH"), id_key("PAYER").alias("payer"),
                              id_key("ORGANIZATION").alias("organization")).agg(*M.visit_partials(), both)
    return sums.select(*keys, *_GROUP, *[F.coalesce(c, F.lit(0)).alias(c) for c in _SUMS])


def known_names(payers: DataFrame, organizations: DataFrame, *keys: str) -> DataFrame:
    """How many rows give each payer and facility id each name, per `keys`."""
    both = [t.select(*keys, F.lit(kind).alias("kind"), id_key("Id").alias("id"), F.col("NAME").alias("name"))
            for kind, t in (("payer", payers), ("organization", organizations))]
    return both[0].unionByName(both[1]).groupBy(*keys, "kind", "id", "name").agg(F.count(F.lit(1)).alias("times"))


def _replaced(states: DataFrame, table: str) -> DataFrame:
    """Per delivery that changed a table: the version that came (factor 1) and the one that went (-1)."""
    both = F.array(*[F.struct(F.col(table + when).alias("version"), F.lit(factor).alias("factor")) for when, factor in (("", 1), ("_before", -1))])
    return F.broadcast(states.where(f"{table} != {table}_before").select("DELIVERY", F.inline(both)))


def _named(sums: DataFrame, names: DataFrame, states: DataFrame, when: str = "") -> DataFrame:
    """Sums under the names that their payer and facility had after the delivery, or before it.

    They count once for every name, and under NULL without one.
    """
    for kind, column in (("payer", "PAYER_NAME"), ("organization", "ORGANIZATION_NAME")):
        held = F.broadcast(states.select("DELIVERY", F.col(f"{kind}{when}").alias("version")))
        own = names.where(F.col("kind") == kind).select("version", F.col("id").alias(kind), F.col("name").alias(column), "times")
        joined = sums.join(held, "DELIVERY").join(own, ["version", kind], "left")
        sums = joined.select(*[c for c in sums.columns if c not in _SUMS], column, *_times(F.coalesce("times", F.lit(1))))
    return sums.select("DELIVERY", *COST_KEYS, *_SUMS)


def report_changes(states: DataFrame, sums: DataFrame, names: DataFrame) -> DataFrame:
    """What every delivery adds to the report's sums per group.

    `states` has a row per delivery with the versions of `visits`, `payer` and `organization` that were held
    after and before it; `sums` and `names` have the sums and names of each version.
    """
    moved = _added_up(sums.join(_replaced(states, "visits"), "version").select("DELIVERY", *_GROUP, *_times(F.col("factor"))), "DELIVERY", *_GROUP)
    held = states.where("payer != payer_before or organization != organization_before")
    kept = sums.join(F.broadcast(held.select("DELIVERY", F.col("visits_before").alias("version"))), "version")
    for kind in ("payer", "organization"):
        renamed = (names.where(F.col("kind") == kind).join(_replaced(states, kind), "version").groupBy("DELIVERY", "id", "name")
                   .agg(F.sum(F.col("times") * F.col("factor")).alias("times")).where("times != 0"))
        own = renamed.select("DELIVERY", F.col("id").alias(kind), F.lit(True).alias(f"_{kind}")).distinct()
        kept = kept.join(own, ["DELIVERY", kind], "left")
    kept = kept.where("_payer or _organization").select("DELIVERY", *_GROUP, *_SUMS)
    gone = _named(kept, names, states, "_before").select("DELIVERY", *COST_KEYS, *_times(F.lit(-1)))
    return _added_up(_named(moved.unionByName(kept), names, states).unionByName(gone), "DELIVERY", *COST_KEYS)


def _updates(wh: Warehouse) -> list:
    """The finished updates in order, one row per delivery taken up."""
    wh.spark.sql(f"CREATE TABLE IF NOT EXISTS {wh.table('ops', 'costs_updates')} ({UPDATES_SCHEMA}) USING parquet")
    return wh.read("ops", "costs_updates").orderBy("update_no").collect()


def _part(wh: Warehouse, updates: list, name: str) -> DataFrame:
    """A part as the last update left it, empty before the first."""
    if not updates:
        return wh.spark.createDataFrame([], _PARTS[name])
    return wh.spark.read.schema(_PARTS[name]).parquet(f"{updates[-1]['path']}/{name}")


def _take_up(wh: Warehouse, states: DataFrame, sums: DataFrame, names: DataFrame) -> None:
    """Bring the stored report up to date with all deliveries in `states`; see `report_changes`."""
    done, run_id = _updates(wh), new_run_id()
    path = wh.version_path("gold", "costs", run_id)

    def store(folder: str, rows: DataFrame) -> DataFrame:
        rows.write.mode("errorifexists").parquet(folder)
        return wh.spark.read.schema(rows.schema).parquet(folder)

    states = store(wh.staging_path(run_id, "states"), states)
    deliveries = [r["DELIVERY"] for r in states.select("DELIVERY").orderBy("DELIVERY").collect()]
    if not deliveries:
        return
    before = F.lit(_BEFORE).alias("version")
    sums = store(wh.staging_path(run_id, "sums"), sums.unionByName(_part(wh, done, "sums").select(before, "*")))
    names = store(wh.staging_path(run_id, "names"), names.unionByName(_part(wh, done, "names").select(before, "*")))
    last = states.where(F.col("DELIVERY") == deliveries[-1]).first()
    store(f"{path}/sums", sums.where(F.col("version") == last["visits"]).drop("version"))
    store(f"{path}/names", names.where(F.col("version") == F.when(F.col("kind") == "payer", last["payer"]).otherwise(last["organization"])).drop("version"))
    changes = store(f"{path}/changes", report_changes(states, sums, names))
    store(f"{path}/report", _added_up(_part(wh, done, "report").unionByName(changes.drop("DELIVERY")), *COST_KEYS))
    taken = [(len(done) + number, delivery, path) for number, delivery in enumerate(deliveries, 1)]
    wh.append("ops", "costs_updates", wh.spark.createDataFrame(taken, UPDATES_SCHEMA).coalesce(1))


def update_costs_report(wh: Warehouse, delivery: str) -> None:
    """Bring the stored cost report up to date with the silver tables, which `delivery` was loaded into last."""
    after, before = F.lit("after"), F.lit(_BEFORE)
    states = wh.spark.range(1).select(F.lit(delivery).alias("DELIVERY"), *[c for t in _VERSIONED for c in (after.alias(t), before.alias(f"{t}_before"))])
    _take_up(wh, states, visit_sums(wh.read("silver", "encounters")).select(after.alias("version"), "*"),
             known_names(wh.read("silver", "payers"), wh.read("silver", "organizations")).select(after.alias("version"), "*"))


def catch_up_costs_report(wh: Warehouse, run_id: str) -> None:
    """Take up every delivery of a run of `catch_up`, as if the report had been updated after each of them.

    All deliveries are compared with the ones before them at once, so the number of Spark jobs doesn't grow with them.
    """
    loaded = F.when(F.col("status") == "loaded", F.col("delivery"))
    so_far = Window.partitionBy("table_name").orderBy("delivery")
    held = read_outcomes(wh, run_id).where("layer = 'silver'").select(
        "delivery", "table_name", F.coalesce(F.max(loaded).over(so_far), F.lit(_BEFORE)).alias("after"),
        F.coalesce(F.max(loaded).over(so_far.rowsBetween(Window.unboundedPreceding, -1)), F.lit(_BEFORE)).alias("before"))
    states = held.groupBy(F.col("delivery").alias("DELIVERY")).agg(*[
        F.max(F.when(F.col("table_name") == table, F.col(column))).alias(name + suffix)
        for name, table in _VERSIONED.items() for column, suffix in (("after", ""), ("before", "_before"))])
    visits, payers, organizations = (silver_versions(wh, run_id, table).withColumnRenamed("delivery", "version") for table in _VERSIONED.values())
    _take_up(wh, states, visit_sums(visits, "version"), known_names(payers, organizations, "version"))


def current_costs_report(wh: Warehouse, after: str | None = None) -> DataFrame:
    """The stored report, with the columns and values that `report_costs` gives for the silver tables.

    With `after`, as it stood when that delivery had been taken up (the last time, if it was more than once).
    """
    updates = _updates(wh)
    if after is None:
        sums = _part(wh, updates, "report")
    else:
        last = max(place for place, u in enumerate(updates) if u["delivery"] == after)
        earlier = [u for u in updates[:last] if u["path"] != updates[last]["path"]]
        own = _part(wh, updates[:last + 1], "changes").where(F.col("DELIVERY") <= after).drop("DELIVERY")
        sums = _added_up(_part(wh, earlier, "report").unionByName(own), *COST_KEYS)
    known = [F.when(F.col(f"{c}_n") > 0, F.col(f"{c}_c")).alias(f"{c}_c") for c in ("_base", "_claim", "_cover", "_unc")]
    return sums.select(*COST_KEYS, "_n", "_base_n", "_claim_n", *known).select(
        *COST_KEYS, M.ENCOUNTER_COUNT(), M.AVG_BASE_COST(), M.AVG_TOTAL_CLAIM_COST(), M.TOTAL_CLAIM_COST(),
        M.TOTAL_PAYER_COVERAGE(), M.TOTAL_UNCOVERED_COST())


def costs_report_changes(wh: Warehouse) -> DataFrame:
    """How every delivery changed the counts and totals of the report's groups; groups it left alone have no row."""
    paths = list(dict.fromkeys(f"{u['path']}/changes" for u in _updates(wh)))
    found = wh.spark.read.schema(_PARTS["changes"]).parquet(*paths) if paths else wh.spark.createDataFrame([], _PARTS["changes"])
    totals = [M.ENCOUNTER_COUNT(), M.TOTAL_CLAIM_COST(), M.TOTAL_PAYER_COVERAGE(), M.TOTAL_UNCOVERED_COST()]
    return found.where("_n != 0 or _claim_c != 0 or _cover_c != 0 or _unc_c != 0").select("DELIVERY", *COST_KEYS, *totals).toDF(
        "DELIVERY", *COST_KEYS, "ENCOUNTER_COUNT_CHANGE", "TOTAL_CLAIM_COST_CHANGE", "TOTAL_PAYER_COVERAGE_CHANGE", "TOTAL_UNCOVERED_COST_CHANGE")
