"""Tests that block-wise ranks, totals and quantiles match their single-machine equivalents."""

import random
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest

from donorkeep.operators.blocks import RangeBlocks, with_running_totals
from donorkeep.operators.quantiles import exact_quantiles
from donorkeep.plans.intake.queries import ordered_donation_log
from tests.support import assert_same_rows, make_dataframe


@pytest.fixture(scope="module")
def lopsided(spark):
    """Skewed data: one group has two thirds of the rows, tightly clustered. Includes a null key and a null value."""
    rng = random.Random(3)
    rows = [("big", 0.5 + i * 1e-12, rng.randrange(5)) for i in range(2000)]
    rows += [
        (rng.choice([None, "a", "z"]), rng.random(), rng.randrange(5))
        for _ in range(1000)
    ]
    return make_dataframe(
        spark, [*rows, ("big", None, 1)], "g string, x double, n int"
    ).repartition(5)


def test_blocks_are_balanced_and_follow_sort_order(lopsided, tiny_blocks):
    blocked_df = RangeBlocks.fit(lopsided, ["g", "x"]).with_block(lopsided, "block")
    block_ids = [row.block for row in blocked_df.orderBy("g", "x").collect()]
    assert block_ids == sorted(block_ids)
    assert max(Counter(block_ids).values()) < len(block_ids) / 10


def test_running_totals_match_window_function(lopsided, tiny_blocks):
    expected_df = lopsided.selectExpr(
        "*",
        "sum(n) over (partition by g order by x) as run",
        "sum(n) over (partition by g) as run_total",
    )
    actual_df = with_running_totals(lopsided, ["g"], ["x"], {"run": "n"})
    assert_same_rows(
        *[
            df.selectExpr("g", "string(x)", "run", "run_total")
            for df in (actual_df, expected_df)
        ]
    )


def test_quantiles_interpolate_like_numpy(spark, tiny_blocks):
    rng = random.Random(5)
    samples = {
        "few": [1.0, 2.0, 3.0, 10.0],
        "tied": [1.0, 1.0, 1.0, 1.0, 5.0],
        "single": [-2.0],
        "many": [float(rng.randrange(-200, 200)) for _ in range(998)],
    }
    counts = [
        (name, value, count)
        for name, values in samples.items()
        for value, count in Counter(values).items()
    ]
    probabilities = [0, 0.25, 0.5, 0.75, 1]
    actual = dict(
        exact_quantiles(
            make_dataframe(spark, counts, "g string, value double, count long"),
            ["g"],
            probabilities,
        ).collect()
    )
    assert actual == {
        name: list(np.quantile(values, probabilities))
        for name, values in samples.items()
    }
    assert actual["few"][1:4] == [1.75, 2.5, 4.75]


def test_exported_log_is_ordered_across_files(spark, sample_dir, tmp_path):
    num_rows = ordered_donation_log(spark, sample_dir, str(tmp_path)).count()
    files = sorted((tmp_path / "ordered_donation_log").glob("*.parquet"))
    assert len(files) > 1
    assert [
        position
        for path in files
        for position in pq.read_table(path)["log_position"].to_pylist()
    ] == list(range(num_rows))
