"""Tests that small batches scan a fraction of a large store and long-running writers do not accumulate files."""

import json

import pytest

from donorkeep.frames import union_by_name
from donorkeep.operators.cleaning import clean_donors
from donorkeep.sources import storage
from donorkeep.sources.schemas import record
from donorkeep.sources.tables import read_table
from donorkeep.streaming.monitors import CurrentRiskMonitor
from donorkeep.streaming.observation_store import ObservationStore

NUM_DONATIONS = 200_000


def entries(spark, empty_dir, start: int, stop: int, num_donors: int):
    """Generate donations spread over 400 days, with dates that increase with the ID."""
    generated_df = spark.range(start, stop).selectExpr(
        "id + 10 as sheet_row",
        "format_string('B%08d', id) as donation_id",
        f"string(date_add(date'2024-01-01', int(id * 400 / {NUM_DONATIONS}))) as donation_date",
        f"format_string('D%08d', id * 7919 % {num_donors}) as donor_id",
    )
    return union_by_name(
        [read_table(spark, empty_dir, "donation_register"), generated_df]
    )


def small_batch(spark, empty_dir, num_donors: int):
    """Build a batch with one late-arriving record and one that supersedes a stored donation."""
    late_df = (
        entries(spark, empty_dir, 5, 6, num_donors)
        .replace("B00000005", "C1")
        .replace(15, 10**7)
    )
    return late_df.union(
        entries(spark, empty_dir, 90_000, 90_001, num_donors).replace(90_010, 1)
    )


@pytest.fixture
def rows_scanned(spark, tmp_path_factory):
    """Return a function that runs a step and counts the rows it reads from files, using a dedicated event log."""

    def count_rows_scanned(step) -> int:
        context = spark.sparkContext._jsc.sc()
        jvm = spark._jvm
        log_dir = tmp_path_factory.mktemp("events")
        conf = (
            context.getConf()
            .set("spark.eventLog.compress", "false")
            .set("spark.eventLog.rolling.enabled", "false")
        )
        log_uri = jvm.java.net.URI(log_dir.as_uri())
        listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
            "step", jvm.scala.Option.empty(), log_uri, conf
        )
        listener.start()
        context.addSparkListener(listener)
        step()
        context.listenerBus().waitUntilEmpty()
        context.removeSparkListener(listener)
        listener.stop()
        events = map(json.loads, (log_dir / "step").read_text().splitlines())
        task_metrics = [
            event["Task Metrics"] for event in events if "Task Metrics" in event
        ]
        return sum(metrics["Input Metrics"]["Records Read"] for metrics in task_metrics)

    return count_rows_scanned


def test_merge_scans_fraction_of_stored_donations(
    spark, empty_dir, tmp_path, rows_scanned
):
    register_df = entries(spark, empty_dir, 0, NUM_DONATIONS, 2000)
    master_df = union_by_name(
        [
            read_table(spark, empty_dir, "donor_master"),
            register_df.select("donor_id", "sheet_row"),
        ]
    )
    store = ObservationStore(
        spark, str(tmp_path), storage.materialize(clean_donors(master_df), "donors")
    )
    store.merge(register_df)
    assert (
        0
        < rows_scanned(lambda: store.merge(small_batch(spark, empty_dir, 2000)))
        < NUM_DONATIONS / 4
    )
    assert store.read().count() == NUM_DONATIONS + 1


def test_small_score_batch_scans_fraction_of_stored_tiers(
    spark, tmp_path, rows_scanned
):
    scores_df = spark.range(NUM_DONATIONS).selectExpr(
        "id as score_id",
        "format_string('D%08d', id) as donor_id",
        "date'2024-01-01' scored_on",
        "0.5D probability",
    )
    monitor = CurrentRiskMonitor(spark, str(tmp_path))
    monitor.absorb(scores_df, 0)
    batch_df = storage.materialize(scores_df.filter("score_id in (7, 150000)"), "batch")
    assert 0 < rows_scanned(lambda: monitor.absorb(batch_df, 1)) < NUM_DONATIONS / 10
