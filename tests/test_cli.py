from __future__ import annotations

import json
from datetime import date
from pathlib import Path

import pytest

from hourloom import cli
from hourloom.plans.catalog import JOBS
from hourloom.sources.paging import Response
from tests.support import make_collection_page, rows_of, write_landing


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda master: spark)


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        cli.main(["run", "--help"])
    assert set(JOBS) <= set(capsys.readouterr().out.split())


def test_job_docs_are_up_to_date():
    job_docs = (Path(__file__).parents[1] / "docs" / "jobs.md").read_text()
    assert [
        name
        for name, job in JOBS.items()
        if f"**{name}**" not in job_docs or job.__doc__ not in job_docs
    ] == []


def test_run_applies_job_options_and_saves_result(spark, dirty_landing, tmp_path):
    output_path = str(tmp_path / "result")
    options = [
        "--landing",
        dirty_landing,
        "--period",
        "2024-04-01..2024-04-07",
        "--save-to",
        output_path,
    ]
    assert cli.main(["run", "role_demand_vs_capacity", *options]) == 0
    assert set(rows_of(spark.read.parquet(output_path), "week_start")) == {
        (date(2024, 4, 1),)
    }


def test_sync_prints_report_and_exits_nonzero_on_failure(tmp_path, warehouse, capsys):
    def run_sync(dir_name, value):
        landing_dir = write_landing(
            tmp_path / dir_name,
            sync_manifest=[{"table_name": "t", "run_order": 1, "endpoint": "things"}],
            collection_pages=[make_collection_page("things", [{"id": 1, "v": value}])],
        )
        exit_code = cli.main(
            ["sync", "--landing", landing_dir, "--warehouse", warehouse.root]
        )
        return exit_code, json.loads(capsys.readouterr().out)

    assert run_sync("first", 1) == (
        0,
        {"status": "ok", "total_rows": 1, "per_table": {"t": 1}},
    )
    exit_code, report = run_sync("second", "text")
    assert (exit_code, report["message"]) == (
        1,
        "v is stored as bigint but arrives as string",
    )
    assert cli.main(["check", "--warehouse", warehouse.root, "t"]) == 0
    assert [
        (row["stored_rows"], row["last_extract"])
        for row in json.loads(capsys.readouterr().out)
    ] == [(1, 1)]
    assert cli.main(["sql", "--warehouse", warehouse.root, "SELECT v + 41 FROM t"]) == 0
    assert "|42" in capsys.readouterr().out
    assert (
        cli.main(["truncate", "--warehouse", warehouse.root, "t"]),
        warehouse.count("t"),
    ) == (0, 0)


def test_pull_sends_headers_from_env_and_reports_incomplete_requests(
    tmp_path, monkeypatch, capsys
):
    def make_fake_api(url, headers, paths=None):
        return lambda request: (
            Response(200, "{}") if headers == {"Key": "made-up"} else None
        )

    # Dummy API key for the test.
    monkeypatch.setenv("PLANNER_KEY", "made-up")
    monkeypatch.setattr(cli, "PlannerApi", make_fake_api)
    monkeypatch.setattr(cli, "TrackerApi", make_fake_api)
    (tmp_path / "sync_manifest.json").write_text("")
    options = "--planner-url p --planner-header Key=PLANNER_KEY --tracker-url t"
    options += " --first-day 2024-03-04 --last-day 2024-03-04"
    assert cli.main(["pull", "--landing", str(tmp_path), *options.split()]) == 1
    assert [
        chain["endpoint"] for chain in json.loads(capsys.readouterr().out)["unfinished"]
    ] == ["report"]

    (tmp_path / "sync_manifest.json").write_text(
        '{"table_name": "time", "run_order": 1, "source_kind": "tracker"}'
    )
    assert (
        cli.main(
            [
                "poll",
                "--landing",
                str(tmp_path),
                "--warehouse",
                str(tmp_path / "w"),
                *options.split(),
            ]
        )
        == 1
    )
    failures = json.loads(capsys.readouterr().out)["failures"]
    assert failures == [
        {"table": "time", "request": "the report (pull 2, slice 0, page 1)"}
    ]
