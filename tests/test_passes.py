import pickle
import threading
import time
from pathlib import Path

import numpy as np
import pytest

from donorkeep.models import passes
from donorkeep.models.passes import ShuffleEstimate, run_pass
from donorkeep.parallel import run_dag


@pytest.mark.parametrize(
    ("senders", "collected", "levels"),
    [(1, 0, 0), (3, 10**6, 0), (3, 0, 1), (20, 0, 3)],
)
def test_reducer_inputs_do_not_exceed_fan_in(
    spark, monkeypatch, senders, collected, levels
):
    fan_in_per_level = []
    original_map_packed = passes.map_packed

    def map_packed_spy(df, func, *keys):
        if "sender" in df.columns:
            fan_in_per_level.append(
                df.groupBy(*keys).count().selectExpr("max(count)").first()[0]
            )
        return original_map_packed(df, func, *keys)

    def compute_partial_sums(batches):
        ids = np.concatenate([batch["id"].to_numpy() for batch in batches])
        return [
            (0, 0, np.array([len(ids) * 2**24, ids.sum()])),
            (1, 5, np.array([ids.sum() / 2])),
        ]

    monkeypatch.setattr(passes, "map_packed", map_packed_spy)
    monkeypatch.setattr(passes, "FAN_IN", 3)
    monkeypatch.setattr(passes, "COLLECTED_BYTES", collected)
    input_df = spark.range(1000, numPartitions=senders)
    totals = run_pass(
        input_df,
        compute_partial_sums,
        lambda fit, chunk_id, total: total + chunk_id,
        ShuffleEstimate(2, 24, senders),
    )
    assert {(fit, chunk_id): list(total) for fit, chunk_id, total in totals} == {
        (0, 0): [1000 * 2**24, 499_500],
        (1, 5): [249_755],
    }
    assert len(fan_in_per_level) == levels and all(
        fan_in <= 3 for fan_in in fan_in_per_level
    )


@pytest.mark.parametrize(
    "values",
    [[0, 1, 254, 255, 256, 2**31 - 1], [-1, 300], [2**31, 0], [-(2**40)], [0.5]],
)
def test_count_compression_round_trips(values):
    sums = np.array([values, values[::-1]])
    assert (passes._decompress_counts(passes._compress_counts(sums)) == sums).all()


@pytest.mark.parametrize("collected", [0, 10**6])
def test_run_pass_removes_shuffle_files_except_those_backing_cached_input(
    spark, monkeypatch, collected
):
    def list_shuffle_files() -> set[Path]:
        local_dirs = (
            spark._jsc.sc().env().blockManager().diskBlockManager().localDirsString()
        )
        return {
            path
            for local_dir in local_dirs
            for path in Path(local_dir).glob("*/shuffle_*.data")
        }

    def count_rows(batches):
        return [(0, 0, np.array([sum(map(len, batches))]))]

    monkeypatch.setattr(passes, "FAN_IN", 2)
    monkeypatch.setattr(passes, "COLLECTED_BYTES", collected)
    existing_files = list_shuffle_files()
    cached_df = spark.range(100).repartition(4).persist()
    cached_df.collect()
    input_shuffle_files = list_shuffle_files() - existing_files
    ((*_, total),) = run_pass(
        cached_df,
        count_rows,
        lambda fit, chunk_id, total: total,
        ShuffleEstimate(1, 8, 4),
    )
    deadline = time.monotonic() + 10
    while (
        list_shuffle_files() - existing_files != input_shuffle_files
        and time.monotonic() < deadline
    ):
        time.sleep(0.1)
    assert (
        list(total) == [100]
        and input_shuffle_files
        and list_shuffle_files() - existing_files == input_shuffle_files
    )
    cached_df.unpersist()


def test_small_counts_compress_to_single_bytes():
    assert len(pickle.dumps(passes._compress_counts(np.arange(10_000) % 260))) < 12_000


class TestStepGraph:
    def test_step_starts_as_soon_as_its_dependencies_complete(self, spark):
        release_event = threading.Event()
        steps = {
            "slow": lambda: release_event.wait(30),
            "quick": lambda start: start + 1,
            "release": lambda quick: release_event.set(),
            "last": lambda slow, quick: (
                slow,
                quick,
                spark.sparkContext.getLocalProperty("spark.scheduler.pool"),
            ),
        }
        assert run_dag(spark, steps, start=1)["last"] == (True, 2, "last")

    def test_failure_skips_only_downstream_steps(self, spark):
        executed = []
        steps = {
            "broken": lambda: 1 / 0,
            "after": lambda broken: executed.append(1),
            "beside": lambda: executed.append(2),
        }
        with pytest.raises(ZeroDivisionError):
            run_dag(spark, steps)
        assert executed == [2]

    def test_rejects_unresolvable_dependencies(self, spark):
        with pytest.raises(ValueError, match="second"):
            run_dag(spark, {"first": lambda second: 1, "second": lambda first: 2})
