"""The command line runs refreshes and reports; delivered rows are made up for the test."""

import uuid

from carelake.__main__ import main
from carelake.jobs.catch_up import catch_up
from carelake.jobs.storage import Warehouse
from carelake.schemas import BRONZE, TABLE_ORDER
from carelake.sources.files import list_delivery_files, read_delivery_files
from tests.helpers import rows


def test_report_command_writes_parquet(spark, tables, scratch):
    out = f"{scratch}/costs"
    assert main(["report", "monthly_cost_trend", "--tables", tables("sf0.001"), "--out", out]) == 0
    assert spark.read.parquet(out).count() > 0


def test_refresh_loads_an_empty_file_as_an_empty_table_and_stops_at_a_missing_one(spark, tmp_path, scratch, capsys):
    folder = tmp_path / "march 2025"
    folder.mkdir()
    for kind in TABLE_ORDER:
        names = BRONZE[kind].names
        row = ",".join({"Id": "x1", "PATIENT": "x1", "ENCOUNTER": "x1"}.get(n, "") for n in names)
        (folder / f"{kind}.csv").write_text("" if kind == "payers" else f"{','.join(names)}\n{row}\n")
    prefix = f"cli_{uuid.uuid4().hex[:8]}"
    command = ["refresh", "--warehouse", scratch, "--prefix", prefix, "--deliveries", str(tmp_path), "--delivery", "march 2025"]
    assert main(command) == 0
    counts = {name: Warehouse(spark, scratch, prefix).read("silver", name).count() for name in TABLE_ORDER}
    assert counts == {name: int(name != "payers") for name in TABLE_ORDER}
    held = catch_up(Warehouse.fresh(spark, "cli_test"), list_delivery_files(spark, str(tmp_path)), read_delivery_files(spark, str(tmp_path)))
    assert {r[1]: r[3] for r in rows(held) if r[0] == "silver"} == counts

    (folder / "payers.csv").unlink()
    capsys.readouterr()
    assert main(command) == 1
    assert "payers.csv was not delivered" in capsys.readouterr().err
