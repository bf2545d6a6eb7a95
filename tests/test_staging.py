"""Tests for validating, exporting and loading JSON batches. The invalid lines are synthetic."""

import json
from pathlib import Path

from offerlake.history.table import HistoryTable
from offerlake.plans.upsert import upsert_batches
from offerlake.schemas import OFFER, STAGED_LINES
from offerlake.sources.scratch import shared_root
from offerlake.staging.batch_files import read_batch_files
from offerlake.staging.json_lines import (
    load_batches,
    read_offers_json,
    write_offers_json,
)
from tests import brute_force
from tests.builders import at, make_df, json_line, offer, run
from tests.compare import assert_same_rows, collect_sorted_tuples
from tests.failures import stopping_before_commit_of

VALID_LINE = json_line(offer())


def make_staged_lines(*raw_lines, name="r1"):
    return [
        run(name) | {"line_no": line_no, "line": line}
        for line_no, line in enumerate(raw_lines, start=1)
    ]


def json_line_with_raw_value(field, raw):
    return json_line(offer(), **{field: "?"}).replace('"?"', raw)


def test_classifies_each_validation_error(spark):
    lines_by_problem = {
        None: [
            f"  {VALID_LINE}\r",
            json_line(
                offer(),
                extra={"price": [1, -2.5e3, None]},
                title='1, "2": 3}\\',
                seller="",
            ),
            json_line(offer(), title="x" * 50_000 + '"' * 20_000),
            *(
                json_line_with_raw_value("price", raw)
                for raw in ("7", "10000000.5", "1234567890123456.78", '"007.1"')
            ),
            *(
                json_line_with_raw_value("discount_percent", raw)
                for raw in ("5", "1e1", "null")
            ),
            *(
                json_line_with_raw_value("execution_id", raw)
                for raw in ("12345678", "1234e567")
            ),
        ],
        "malformed": [
            *(
                VALID_LINE[:-1],
                f"{VALID_LINE} x",
                f"{VALID_LINE}{VALID_LINE}",
                f"{VALID_LINE},{VALID_LINE}",
                f"{VALID_LINE}]",
                f"[{VALID_LINE}]",
                "null",
                "7",
                '"x"',
            ),
            VALID_LINE.replace('"', "'"),
            *(
                json_line_with_raw_value("price", raw)
                for raw in ("01", "1.", "+1", "NaN")
            ),
        ],
        "missing_field": [
            "{}",
            VALID_LINE.replace('"title"', '"Title"'),
            json_line(offer(), url=None, price="x"),
        ],
        "bad_value": [
            *(
                json_line_with_raw_value("price", raw)
                for raw in (
                    "-1",
                    "1e2",
                    "1.500",
                    "1" * 17,
                    '"1,5"',
                    '""',
                    '"1\\n"',
                    "true",
                )
            ),
            json_line_with_raw_value("original_price", '"n/d"'),
            *(
                json_line_with_raw_value("discount_percent", raw)
                for raw in ('"5"', '"NaN"', "[5]")
            ),
            *(
                json_line_with_raw_value("collected_at", raw)
                for raw in ('"2025-03-01T00:00:00"', '"2025-02-30T00:00:00Z"', "5")
            ),
        ],
    }
    lines = make_staged_lines(
        *(line for raw_lines in lines_by_problem.values() for line in raw_lines),
        "",
        " \t\xa0",
    )
    validated_df = load_batches(make_df(spark, lines, STAGED_LINES))
    expected = [
        problem for problem, raw_lines in lines_by_problem.items() for _ in raw_lines
    ]
    assert collect_sorted_tuples(validated_df, "line_no", "problem") == list(
        enumerate(expected, start=1)
    )
    assert_same_rows(
        validated_df.select("line_no", "offer.*"), brute_force.validate_lines(lines)
    )


def test_export_preserves_decimals_nulls_and_microseconds(spark, tmp_path):
    row = offer(
        price=1855,
        original=None,
        title='a\n"b" \u2028\U0001f600',
        collected_at=at(microseconds=1),
    )
    write_offers_json(make_df(spark, [row], OFFER), str(tmp_path))
    (path,) = tmp_path.glob("run=r1/*.json")
    fields = json.loads(path.read_text(encoding="utf-8"))
    assert list(fields) == OFFER.names
    assert (fields["price"], fields["original_price"]) == ("1855.00", None)
    assert fields["collected_at"] == "2025-03-01T00:00:00.000001Z"
    assert_same_rows(read_offers_json(spark, str(tmp_path)).select("offer.*"), [row])


def test_reexporting_run_overwrites_only_its_partition(spark, tmp_path):
    write_offers_json(
        make_df(spark, [offer("MLB1", name="001"), offer("MLB2", name="1e3")], OFFER),
        str(tmp_path),
    )
    write_offers_json(make_df(spark, [offer("MLB3", name="001")], OFFER), str(tmp_path))
    exported_df = read_offers_json(spark, str(tmp_path))
    assert collect_sorted_tuples(
        exported_df, "offer.execution_id", "offer.item_id"
    ) == [("001", "MLB3"), ("1e3", "MLB2")]
    assert collect_sorted_tuples(spark.read.json(str(tmp_path)), "item_id") == [
        ("MLB2",),
        ("MLB3",),
    ]
    assert sorted(path.name for path in tmp_path.glob("[!_.]*")) == [
        "run=001",
        "run=1e3",
    ]


def test_reads_standalone_json_lines_file(spark, tmp_path):
    (tmp_path / "batch.ndjson").write_text(f"{VALID_LINE}\r\n\n{{\n")
    loaded_df = read_offers_json(spark, str(tmp_path / "batch.ndjson"))
    assert collect_sorted_tuples(loaded_df, "problem", "offer.item_id") == [
        (None, "MLB1"),
        ("malformed", None),
    ]


def test_preserves_line_numbers_across_file_splits(spark, tmp_path, setting):
    lines = make_staged_lines(
        *(f"line {n}" if n % 7 else "" for n in range(1, 200)), name="0_1"
    ) + make_staged_lines("x", name="2")
    for execution_id in ("0_1", "2"):
        run_dir = (
            tmp_path / "inbox" / f"run={at().timestamp() * 1e6:.0f}_{execution_id}"
        )
        run_dir.mkdir(parents=True)
        run_lines = [
            row["line"] for row in lines if row["execution_id"] == execution_id
        ]
        (run_dir / "batch.jsonl").write_text("\n".join(run_lines))
    setting("spark.sql.files.maxPartitionBytes", 100)
    assert_same_rows(read_batch_files(spark, str(tmp_path / "inbox")), lines)


def test_rejects_entire_invalid_batch_and_cleans_up_staging_data(spark, tmp_path):
    lines = make_staged_lines(VALID_LINE, "", VALID_LINE.replace(", ", ",\n", 1))
    lines += make_staged_lines(json_line(offer("MLB2", name="r2")), "{", name="r2")
    staged_df = make_df(spark, lines + lines, STAGED_LINES)
    reports_dir = str(tmp_path / "reports")
    history = HistoryTable(spark, str(tmp_path / "history"))
    history.create()
    scratch_dir = Path(shared_root(spark))
    paths_before = set(scratch_dir.iterdir())

    with stopping_before_commit_of("history"):
        upsert_batches(staged_df, history, str(tmp_path / "first attempt"))
    counts = upsert_batches(staged_df, history, reports_dir)

    assert set(scratch_dir.iterdir()) == paths_before
    assert collect_sorted_tuples(counts, "execution_id", "inserted", "duplicates") == [
        ("r1", 2, 0)
    ]
    assert collect_sorted_tuples(history.rows(), "item_id") == [("MLB1",)]
    rejected_df = spark.read.parquet(f"{reports_dir}/*/refused")
    assert collect_sorted_tuples(rejected_df, "execution_id", "line_no", "problem") == [
        ("r2", 1, None),
        ("r2", 2, "malformed"),
    ]
    assert collect_sorted_tuples(
        upsert_batches(staged_df, history, reports_dir), "inserted", "duplicates"
    ) == [(0, 2)]
