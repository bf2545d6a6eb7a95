"""Tests for the CLI, run against the shared test SparkSession."""

import json

import pytest

from offerlake import cli
from offerlake.history.table import HistoryTable
from offerlake.schemas import HISTORY, PAGES
from tests.builders import card, json_line, write_parquet, money, offer, page
from tests.compare import collect_sorted_tuples


@pytest.fixture
def command(spark, monkeypatch, tmp_path):
    """Return a function that runs a CLI command, replacing `@` with the test's temporary directory."""
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    return lambda line: cli.main(
        [arg.replace("@", str(tmp_path)) for arg in line.split()]
    )


def test_history_commands_end_to_end(spark, command, tmp_path, capsys):
    write_parquet(tmp_path / "pages" / "first.parquet", [page(card(price=100))], PAGES)
    assert (
        command("collect @/pages --history @/history --reports @/reports --max-pages 1")
        == 0
    )

    write_parquet(
        tmp_path / "pages" / "second.parquet",
        [page(card(price=90), name="r2", hours=1)],
        PAGES,
    )
    assert command("follow @/pages --history @/history --state @/state") == 0
    assert command("validate --history @/history --as-of 2025-03-02T00:00Z") == 0

    inbox = tmp_path / "inbox" / "run=1740794400000000_r3"
    inbox.mkdir(parents=True)
    (inbox / "batch.jsonl").write_text(
        json_line(offer(price=999.99, original=1000, name="r3", hours=2))
    )
    assert command("upsert @/inbox --history @/history --reports @/reports") == 0

    capsys.readouterr()
    assert command("superseded @/reports") == command("superseded @/history") == 0
    assert (
        capsys.readouterr().out
        == f"file:{tmp_path}/reports/_superseded/edition=00000001\n"
    )
    assert command("view --history @/history --name latest_prices") == 0
    assert collect_sorted_tuples(spark.table("latest_prices"), "price") == [
        (money(999.99),)
    ]

    assert command("validate --history @/history --as-of 2025-03-02T00:00Z") == 1
    report = json.loads(capsys.readouterr().out)
    assert (report["row_count"], report["discounted"]) == (3, 2)

    assert (
        command(
            "archive --history @/history --archive @/archive --unseen-since 2025-03-02T00:00Z"
        )
        == 0
    )
    assert collect_sorted_tuples(
        HistoryTable(spark, str(tmp_path / "history")).rows(), "price"
    ) == [(money(999.99),)]


def test_creates_history_from_export_only_once_and_writes_report(
    spark, command, tmp_path
):
    write_parquet(
        tmp_path / "export.parquet", [offer("MLB1"), offer("MLB2", 50)], HISTORY
    )
    assert command("create @/export.parquet --history @/history") == 0
    with pytest.raises(SystemExit, match="already"):
        command("create @/export.parquet --history @/history")
    assert command("report badges --history @/history --output @/badges") == 0
    assert collect_sorted_tuples(spark.read.parquet(str(tmp_path / "badges")), "*") == [
        ("COMUM", 2, 62.5)
    ]


def test_named_query_writes_full_result(spark, command, data_dir, tmp_path):
    assert command(f"query top_sellers {data_dir} --output @/result") == 0
    assert collect_sorted_tuples(
        spark.read.parquet(str(tmp_path / "result")), "position"
    ) == [(n,) for n in range(1, 11)]


def test_lists_queries_with_descriptions(command, capsys):
    assert command("queries") == 0
    assert "The ten biggest discounts" in capsys.readouterr().out


@pytest.mark.parametrize(
    "line",
    [
        "collect @ --reports @ --dry-run --max-pages 11",
        "collect @ --reports @",
        "validate --history @/missing",
        "validate --history @ --as-of 2025-03-01",
    ],
)
def test_rejects_invalid_arguments(command, line):
    with pytest.raises(SystemExit) as exc_info:
        command(line)
    assert exc_info.value.code
