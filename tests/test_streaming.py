"""Tests for streaming jobs with late data, duplicate deliveries, and failures during a micro-batch."""

from itertools import count
from pathlib import Path

import pytest

from offerlake.plans.collect import default_categories
from offerlake.schemas import HISTORY
from offerlake.sources.scratch import shared_root
from offerlake.streaming.deadlines import RunDeadlines
from offerlake.streaming.ingest import ScheduledIngest
from offerlake.streaming.items import CurrentPrices, NewOffers, RecordLows
from offerlake.streaming.queries import stream_run_deadlines
from offerlake.streaming.windows import BadgeSessions, HourlyCategoryStats
from tests.builders import at, card, make_df, write_parquet, money, offer, page
from tests.compare import collect_sorted_tuples
from tests.failures import stopping_before_commit_of


@pytest.fixture
def state(tmp_path):
    return str(tmp_path / "job")


@pytest.fixture
def deliver(tmp_path):
    """Return a helper that writes any given rows to a new landing file and runs the job on all available input."""
    file_counter = count()

    def write_and_process(job, *rows):
        if rows:
            write_parquet(
                tmp_path / "landing" / f"{next(file_counter)}.parquet", rows, job.schema
            )
        job.catch_up(str(tmp_path / "landing"))

    return write_and_process


def test_ingest_resumes_after_failed_merge_and_handles_late_and_duplicate_runs(
    spark, state, deliver, tmp_path
):
    def create_job():
        return ScheduledIngest(
            spark, state, str(tmp_path / "history"), default_categories(spark)
        )

    malformed_card = card("MLB9", None, seller="&#" + "9" * 5000)
    newer_page = page(
        malformed_card + card(seller="Nova", badge="oferta do dia"),
        name="newer",
        hours=48,
    )
    create_job().table().create()
    with stopping_before_commit_of("history"):
        deliver(create_job(), newer_page)
    assert create_job().result().isEmpty()
    deliver(
        create_job(),
        newer_page,
        page(card(seller="Antiga") + card("MLB2"), name="late"),
    )

    assert collect_sorted_tuples(
        create_job().result(),
        "item_id",
        "seller",
        "promotion_type",
        "inserted_at",
        "last_seen_at",
    ) == [
        ("MLB1", "Antiga", "OFERTA DO DIA", at(), at(48)),
        ("MLB2", "Loja", None, at(), at()),
    ]
    summaries = create_job().summaries().rows()
    assert collect_sorted_tuples(
        summaries, "execution_id", "inserted", "duplicates"
    ) == [("late", 1, 1), ("newer", 1, 0)]


@pytest.mark.parametrize("failing", ["hours", "ledger"])
def test_counts_rows_exactly_once_regardless_of_failure_point(
    spark, state, deliver, failing
):
    job = HourlyCategoryStats(spark, state)
    deliver(job, offer(name="r1"))
    with stopping_before_commit_of(failing):
        deliver(job, offer(name="r1"), offer(price=50, name="r2"))
    deliver(job, offer(price=50, name="r2"))
    assert collect_sorted_tuples(
        job.result(), "sightings", "lowest_price", "mean_discount"
    ) == [(2, money(50), 62.5)]


def test_late_row_does_not_overwrite_newer_price(spark, state, deliver):
    job = CurrentPrices(spark, state)
    deliver(job, offer(price=200, hours=9), offer("MLB2"))
    with stopping_before_commit_of("items"):
        deliver(job, offer(price=80))
    deliver(job)
    assert collect_sorted_tuples(
        job.result(),
        "item_id",
        "price",
        "on_promotion",
        "first_seen_at",
        "lowest_price",
    ) == [
        ("MLB1", money(200), False, at(), money(80)),
        ("MLB2", money(100), True, at(), money(100)),
    ]


def test_new_offers_emits_each_key_once(spark, state, deliver):
    job = NewOffers(spark, state, make_df(spark, [offer("MLB1")], HISTORY))
    deliver(
        job,
        offer("MLB1", name="first", hours=900),
        offer("MLB2", name="first", hours=900),
    )
    deliver(job, offer("MLB2", name="late"), offer("MLB3", name="late"))
    assert collect_sorted_tuples(job.result(), "item_id", "execution_id") == [
        ("MLB2", "first"),
        ("MLB3", "late"),
    ]


def test_late_row_retracts_and_corrects_alerts(spark, state, deliver):
    job = RecordLows(
        spark, state, make_df(spark, [offer("MLB1", 100), offer("MLB2", 10)], HISTORY)
    )
    deliver(job, offer(price=90, hours=5), offer(price=70, hours=6))
    assert collect_sorted_tuples(job.result(), "price", "previous_low") == [
        (money(70), money(90)),
        (money(90), money(100)),
    ]
    deliver(job, offer(price=80, hours=1), offer("MLB2", 9))
    assert collect_sorted_tuples(job.result(), "price", "previous_low") == [
        (money(9), money(10)),
        (money(70), money(80)),
        (money(80), money(100)),
    ]


def test_late_row_merges_two_sessions(spark, state, deliver):
    def make_badged_offer(hours):
        return offer(name=f"r{hours}", hours=hours, promotion_type="OFERTA DO DIA")

    job = BadgeSessions(spark, state)
    deliver(job, make_badged_offer(-100), make_badged_offer(20), make_badged_offer(44))
    assert job.result().count() == 3
    deliver(job, make_badged_offer(32), make_badged_offer(44))
    assert collect_sorted_tuples(
        job.result(), "started_at", "last_seen_at", "sightings"
    ) == [
        (at(-100), at(-100), 1),
        (at(20), at(44), 3),
    ]


def test_handles_completion_event_arriving_before_start_event(spark, state, deliver):
    def make_log_entry(seconds, message):
        line = f'{{"execution_id": "r1", "message": "{message}", "time": "{at(seconds=seconds).isoformat()}"}}'
        return {"entry_id": seconds, "landed_at": at(), "line": line}

    job = RunDeadlines(spark, state)
    deliver(
        job, make_log_entry(120, "run complete"), make_log_entry(500, "run started")
    )
    assert collect_sorted_tuples(job.result(), "state") == [("unfinished",)]
    deliver(
        job,
        make_log_entry(0, "run started"),
        {"entry_id": 1, "landed_at": at(), "line": "not JSON"},
    )
    assert collect_sorted_tuples(job.result(), "completed_at", "state") == [
        (at(seconds=120), "on_time")
    ]


def test_streams_source_table_without_copying(spark, awkward_dir):
    scratch_dir = Path(shared_root(spark))
    paths_before = set(scratch_dir.iterdir())
    stream_run_deadlines(spark, awkward_dir)
    written_names = {
        path.name
        for new_dir in set(scratch_dir.iterdir()) - paths_before
        for path in new_dir.iterdir()
    }
    assert written_names == {"checkpoint", "runs"}
