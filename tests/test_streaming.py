"""Streams give the batch results however the input is split, across a restart."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from carelake.operators.cleaning import clean_all
from carelake.plans.conditions import costs_by_condition
from carelake.plans.gold import report_conditions, report_costs
from carelake.sources.exports import export_rejects, read_export
from carelake.sources.tables import read_bronze, read_bronze_table, read_export_lines
from carelake.streaming.condition_costs import (
    compact_condition_costs_changes,
    condition_costs_from_changes,
    start_condition_costs_stream,
)
from carelake.streaming.ingest import ingested_rows, quarantined_lines, start_encounter_ingest
from carelake.streaming.reports import (
    compact_conditions_changes,
    compact_costs_changes,
    conditions_report_from_changes,
    costs_report_from_changes,
    start_conditions_stream,
    start_costs_stream,
)
from carelake.testing import assert_same_rows

LOADED_AT = dt.datetime(2025, 6, 30)


def land(df, folder, parts, first, last, order_col=None):
    """Write parts first..last-1 of `parts` consecutive slices of df's row order as new files."""
    seq = F.col(order_col) if order_col else F.monotonically_increasing_id()
    ordered = df.withColumn("_seq", seq)
    b = ordered.agg(F.min("_seq").alias("lo"), F.max("_seq").alias("hi")).first()
    width = (b["hi"] - b["lo"]) // parts + 1
    for i in range(first, last):
        sl = ordered.filter((F.col("_seq") >= b["lo"] + i * width) & (F.col("_seq") < b["lo"] + (i + 1) * width))
        sl.drop("_seq").write.parquet(f"{folder}/part={i}")


@pytest.mark.parametrize("parts", [1, 3])
def test_ingest_equals_batch_reader(spark, tables, scratch, parts):
    lines = read_export_lines(spark, tables("sf0.01"))
    landing, out, bad, ck = f"{scratch}/landing", f"{scratch}/out", f"{scratch}/bad", f"{scratch}/ck"
    land(lines, landing, parts, 0, 1, "line_id")
    start_encounter_ingest(spark, landing, out, bad, ck, max_files_per_trigger=1).awaitTermination()
    if parts > 1:
        land(lines, landing, parts, 1, parts, "line_id")
        start_encounter_ingest(spark, landing, out, bad, ck, max_files_per_trigger=1).awaitTermination()
        # A restart with nothing new must not repeat anything.
        start_encounter_ingest(spark, landing, out, bad, ck).awaitTermination()
    assert_same_rows(ingested_rows(spark, out), read_export(lines, "encounters").toPandas())
    rejects = export_rejects(lines).filter(F.col("file_name").endswith("/encounters.csv"))
    assert_same_rows(quarantined_lines(spark, bad), rejects.toPandas())


def test_costs_stream_equals_batch_report(spark, tables, scratch):
    folder = tables("odd")
    enc = read_bronze_table(spark, folder, "encounters")
    landing, changes, ck = f"{scratch}/landing", f"{scratch}/changes", f"{scratch}/ck"
    land(enc, landing, 3, 0, 2)
    start_costs_stream(spark, landing, changes, ck, loaded_at=LOADED_AT, max_files_per_trigger=1).awaitTermination()
    assert compact_costs_changes(spark, changes) == 1  # later reads start from this snapshot
    land(enc, landing, 3, 2, 3)
    start_costs_stream(spark, landing, changes, ck, loaded_at=LOADED_AT).awaitTermination()
    silver = clean_all(read_bronze(spark, folder), LOADED_AT)
    got = costs_report_from_changes(spark, changes, silver.payers, silver.organizations)
    assert_same_rows(got, report_costs(silver.encounters, silver.payers, silver.organizations).toPandas())


def test_conditions_stream_counts_patients_once(spark, tables, scratch):
    folder = tables("odd")
    cond = read_bronze_table(spark, folder, "conditions")
    landing, changes, ck = f"{scratch}/landing", f"{scratch}/changes", f"{scratch}/ck"
    land(cond, landing, 4, 0, 3)
    start_conditions_stream(spark, landing, changes, ck, loaded_at=LOADED_AT,
                            max_files_per_trigger=1).awaitTermination()
    compact_conditions_changes(spark, changes)
    land(cond, landing, 4, 3, 4)
    start_conditions_stream(spark, landing, changes, ck, loaded_at=LOADED_AT).awaitTermination()
    compact_conditions_changes(spark, changes)
    silver = clean_all(read_bronze(spark, folder), LOADED_AT)
    got = conditions_report_from_changes(spark, changes, silver.patients)
    assert_same_rows(got, report_conditions(silver.conditions, silver.patients).toPandas())


@pytest.mark.parametrize("ahead", [{"conditions": 3, "encounters": 1}, {"conditions": 1, "encounters": 3}])
def test_costs_meet_their_conditions_whichever_arrives_first(spark, tables, scratch, ahead):
    bronze = read_bronze(spark, tables("odd"))
    folders, changes = {name: f"{scratch}/{name}" for name in ahead}, f"{scratch}/changes"

    def run(files):
        stream = start_condition_costs_stream(spark, folders["conditions"], folders["encounters"], changes, f"{scratch}/ck",
                                              loaded_at=LOADED_AT, max_files_per_trigger=files)
        stream.awaitTermination()
        assert not (stream.lastProgress or {}).get("stateOperators")  # no visit is held between batches

    for name, parts in ahead.items():
        land(bronze[name], folders[name], 4, 0, parts)
    run(4)
    compact_condition_costs_changes(spark, changes)
    for name, parts in ahead.items():
        land(bronze[name], folders[name], 4, parts, 4)
    run(100)
    run(100)  # a restart with nothing new
    silver = clean_all(bronze, LOADED_AT)
    expected = costs_by_condition(silver.conditions, silver.encounters).toPandas()
    assert len(expected) > 0
    assert_same_rows(condition_costs_from_changes(spark, changes), expected)


def test_condition_costs_batches_are_not_shuffled_and_count_once(spark, tables, scratch):
    bronze, changes = read_bronze(spark, tables("sf0.001")), f"{scratch}/changes"
    for name in ("conditions", "encounters"):
        bronze[name].write.parquet(f"{scratch}/{name}")
    stream = start_condition_costs_stream(spark, f"{scratch}/conditions", f"{scratch}/encounters", changes, f"{scratch}/ck",
                                          loaded_at=LOADED_AT)
    stream.awaitTermination()
    tracker = spark.sparkContext.statusTracker()
    stages = [len(tracker.getJobInfo(job).stageIds) for job in tracker.getJobIdsForGroup(str(stream.runId))]
    assert stages and set(stages) == {1}
    # Made up for the test: what crashes leave of a batch, one write that finished and one that didn't.
    rows = spark.read.parquet(f"{changes}/batch=0")
    rows.write.parquet(f"{changes}/batch=0/write=finished")
    rows.limit(1).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(f"{changes}/batch=0/write=half")
    silver = clean_all(bronze, LOADED_AT)
    expected = costs_by_condition(silver.conditions, silver.encounters).toPandas()
    assert_same_rows(condition_costs_from_changes(spark, changes), expected)
    assert compact_condition_costs_changes(spark, changes) == 0
    assert_same_rows(condition_costs_from_changes(spark, changes), expected)


def test_batches_keep_no_state_and_a_replayed_one_counts_once(spark, tables, scratch):
    bronze, changes = read_bronze(spark, tables("sf0.001")), f"{scratch}/changes"
    land(bronze.encounters, f"{scratch}/in", 2, 0, 2)
    stream = start_costs_stream(spark, f"{scratch}/in", changes, f"{scratch}/ck", loaded_at=LOADED_AT, max_files_per_trigger=1)
    stream.awaitTermination()
    assert stream.lastProgress["batchId"] > 0 and not stream.lastProgress["stateOperators"]
    spark.read.parquet(changes).where("_batch = 0").write.mode("append").parquet(changes)
    silver = clean_all(bronze, LOADED_AT)
    assert_same_rows(costs_report_from_changes(spark, changes, silver.payers, silver.organizations),
                     report_costs(silver.encounters, silver.payers, silver.organizations).toPandas())


def test_a_half_written_batch_is_replaced_when_the_run_restarts(spark, tables, scratch):
    lines = read_export_lines(spark, tables("sf0.001"))
    landing, bronze, rejects = f"{scratch}/in", f"{scratch}/bronze", f"{scratch}/rejects"
    lines.write.parquet(landing)
    # What a killed first run leaves: the folder of its batch, without the rows.
    for folder in (bronze, rejects):
        spark.createDataFrame([], "file_name string").write.parquet(f"{folder}/batch_id=0")
    start_encounter_ingest(spark, landing, bronze, rejects, f"{scratch}/ck").awaitTermination()
    assert ingested_rows(spark, bronze).count() == read_export(lines, "encounters").count() > 0


def test_a_half_written_snapshot_is_ignored_and_replaced(spark, tables, scratch):
    folder = tables("sf0.001")
    landing, changes = f"{scratch}/in", f"{scratch}/changes"
    read_bronze_table(spark, folder, "encounters").write.parquet(landing)
    start_costs_stream(spark, landing, changes, f"{scratch}/ck", loaded_at=LOADED_AT).awaitTermination()
    spark.conf.set("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false")
    try:
        spark.read.parquet(changes).limit(1).write.parquet(f"{changes}_snapshots/upto=0")
    finally:
        spark.conf.unset("mapreduce.fileoutputcommitter.marksuccessfuljobs")
    silver = clean_all(read_bronze(spark, folder), LOADED_AT)
    expected = report_costs(silver.encounters, silver.payers, silver.organizations).toPandas()
    assert_same_rows(costs_report_from_changes(spark, changes, silver.payers, silver.organizations), expected)
    assert compact_costs_changes(spark, changes) == 0
    assert_same_rows(costs_report_from_changes(spark, changes, silver.payers, silver.organizations), expected)
