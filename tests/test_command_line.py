"""Tests for the CLI commands, run in the shared Spark session on a three-book collection."""

import json

import pytest

from shelfworks.cli.commands import main
from shelfworks.model import (
    BOOKS,
    CHANGE_LOG,
    DOCUMENTS,
    INCOMING_BOOKS,
    INCOMING_PAIRS,
    STAGING,
)
from shelfworks.plans.reports.catalog import CATALOG
from shelfworks.sources.parquet import read_table
from tests.builders import make_change_log_row
from tests.support import collect_sorted_rows, write_table


@pytest.fixture
def run(spark, tmp_path, capsys):
    """Provide a command runner that maps each location to a same-named folder and returns stdout."""
    source = tmp_path / "source"
    document = '{"ma": "a", "gia_moi": "85.000 đ", "ten_tac_gia": "Lê An"}'
    write_table(source, DOCUMENTS, [("d1", document)])
    change_log = [
        make_change_log_row(
            1, "insert", "d2", {"ma": "b", "gia_moi": 5, "ten_tac_gia": "lê an"}
        ),
        make_change_log_row(
            2, "insert", "d3", {"ma": "a", "sku": "c", "gia_moi": 70_000}
        ),
        make_change_log_row(3, "delete", "d2"),
    ]
    write_table(source, CHANGE_LOG, change_log)
    write_table(source, INCOMING_BOOKS, [{"row_no": 1, "sku": "z"}, {"row_no": 2}])
    write_table(source, INCOMING_PAIRS, [("z", 1)])

    def run_command(command, locations):
        options = [f"--{name}={tmp_path / name}" for name in locations.split()]
        checkpoint_options = [
            f"{option}/{command.split()[0]}"
            for option in options
            if "--checkpoint" in option
        ]
        main([*command.split(), *options, *checkpoint_options])
        return capsys.readouterr().out

    return run_command


def test_refresh_and_export_end_to_end(spark, run, tmp_path):
    locations = "source topics staging warehouse quarantine checkpoint"
    assert (
        json.loads(run("refresh --member sku=ma --shop-numbers", locations))["sach"]
        == 2
    )
    assert json.loads(run("export", "warehouse target")) == 2
    catalog = read_table(spark, str(tmp_path / "target"), CATALOG)
    books = collect_sorted_rows(catalog.select("sku", "gia_moi", "authors"))
    assert books == [("a", 85_000, "Lê An"), ("b", 5, "lê an")]


def test_backfill_is_idempotent(spark, run, tmp_path):
    counts = [
        run("backfill --member sku=ma", "source staging quarantine") for _ in range(2)
    ]
    assert list(map(json.loads, counts)) == [1, 0]
    staged = read_table(spark, str(tmp_path / "staging"), STAGING)
    assert collect_sorted_rows(staged.filter("row_seq < 0").select("sku")) == [("a",)]


def test_query_writes_result_to_output(spark, run, tmp_path):
    run("query snapshot_then_tail", "source output")
    assert spark.read.parquet(str(tmp_path / "output")).count() == 3


@pytest.mark.parametrize(
    "command", ["query unknown", "refresh --member price=gia", "capture"]
)
def test_invalid_arguments_exit_with_usage_error(run, command):
    with pytest.raises(SystemExit) as exc_info:
        run(command, "source")
    assert exc_info.value.code == 2


@pytest.mark.thorough
def test_load_and_rewrite_commands_run_in_sequence(spark, run, tmp_path):
    run("capture", "source topics checkpoint")
    run("stage --member sku=ma", "topics staging quarantine checkpoint")
    run("load-new", "staging warehouse quarantine checkpoint")
    run("load-feed", "topics warehouse quarantine checkpoint")
    assert json.loads(run("compact", "staging")) == 3
    assert set(json.loads(run("load", "staging warehouse quarantine")).values()) == {0}
    assert json.loads(run("hand-in", "source warehouse quarantine")) == {
        "sach_incoming": {"inserted": 1, "null_key": 1},
        "sach_tac_gia_incoming": {"inserted": 1},
    }
    run("upsert", "staging warehouse")
    run("repair-links", "staging warehouse")
    run("merge-authors", "warehouse")
    run("consolidate", "warehouse")
    books = read_table(spark, str(tmp_path / "warehouse"), BOOKS).select(
        "sku", "gia_moi"
    )
    assert collect_sorted_rows(books) == [
        ("a", 70_000),
        ("b", 5),
        ("c", 70_000),
        ("z", None),
    ]


@pytest.mark.thorough
@pytest.mark.parametrize(
    ("command", "locations", "table", "rows"),
    [
        ("watch-feed archive", "topics checkpoint", "feed_archive", 3),
        ("watch-feed inserts", "topics checkpoint", "unique_inserts", 3),
        ("watch-books new", "topics warehouse checkpoint", "new_books", 1),
        ("watch-books prices", "topics warehouse checkpoint", "price_points", 1),
        ("watch-log runs", "source checkpoint", "crawl_runs", 1),
        ("watch-log followups", "source checkpoint", "insert_followups", 1),
        ("watch-log documents", "source checkpoint", "enriched_events", 3),
        ("replicate", "source", "document_state.v000001", 3),
    ],
)
def test_watch_and_replicate_commands_write_target_table(
    spark, run, tmp_path, command, locations, table, rows
):
    write_table(tmp_path / "warehouse", BOOKS, [])
    run("capture", "source topics checkpoint")
    run(command, f"{locations} target")
    assert (
        spark.read.parquet(str(tmp_path / "target" / f"{table}.parquet")).count()
        == rows
    )
