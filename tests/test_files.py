"""Reading delivered CSV files from storage numbers every line as the delivered-lines table does."""

import os

from carelake.sources.exports import export_rejects, read_export
from carelake.sources.files import read_delivery_files
from carelake.sources.tables import read_export_lines


def test_files_read_back_as_numbered_lines(spark, tables, scratch):
    lines = read_export_lines(spark, tables("sf0.001"))
    root = scratch.removeprefix("file:")
    by_file = {}
    for r in lines.orderBy("file_name", "line_no").collect():
        by_file.setdefault(r["file_name"], []).append(r["line"])
    for name, text in by_file.items():
        os.makedirs(os.path.dirname(f"{root}/{name}"), exist_ok=True)
        with open(f"{root}/{name}", "w", newline="") as fh:
            fh.write("\n".join(text) + "\n")
    previous = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "2048")  # several blocks per file
    try:
        got = read_delivery_files(spark, root)
        got_rows = {(r["file_name"], r["line_no"]): r["line"] for r in got.collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", previous)
    want = {(r["file_name"], r["line_no"]): r["line"] for r in lines.collect()}
    assert got_rows == want
    # The parsers give the same verdicts on files as on the line table.
    again = read_delivery_files(spark, root)
    assert read_export(again, "encounters").count() == read_export(lines, "encounters").count()
    assert export_rejects(again).select("file_name", "line_no", "reason").orderBy("file_name", "line_no").collect() \
        == export_rejects(lines).select("file_name", "line_no", "reason").orderBy("file_name", "line_no").collect()


def test_only_the_wanted_delivery_is_read_also_with_a_space_in_its_name(spark, scratch):
    root = scratch.removeprefix("file:")
    for name in ("march 2025+a/payers.csv", "march 2025+a/notes.txt", "april/payers.csv"):
        os.makedirs(os.path.dirname(f"{root}/{name}"), exist_ok=True)
        with open(f"{root}/{name}", "w", newline="") as fh:
            fh.write("Id,NAME\r\n\nlast line")
    got = read_delivery_files(spark, root, delivery="march 2025+a")
    assert sorted((r["file_name"], r["line_no"], r["line"]) for r in got.collect()) == [
        ("march 2025+a/payers.csv", 1, "Id,NAME\r"), ("march 2025+a/payers.csv", 2, ""),
        ("march 2025+a/payers.csv", 3, "last line")]
    assert len(got.inputFiles()) == 1
