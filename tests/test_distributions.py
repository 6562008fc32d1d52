import numpy as np
import pyarrow as pa
import pytest

from donorkeep.models import distributions
from donorkeep.models.distributions import BINS, describe
from donorkeep.sources.storage import materialize

NUM_ROWS = 900
SUBSETS = {
    "true": lambda ids: ids >= 0,
    "id % 3 > 0": lambda ids: ids % 3 > 0,
    "id < 2": lambda ids: ids < 2,
}


@pytest.fixture(scope="module")
def columns():
    rng = np.random.default_rng(0)
    return {
        "spread": rng.normal(1e6, 1, NUM_ROWS),
        "tied": np.where(
            rng.random(NUM_ROWS) < 0.6, 99, rng.integers(100, size=NUM_ROWS)
        ).astype(float),
        "few": rng.integers(BINS, size=NUM_ROWS).astype(float),
        "gappy": np.where(rng.random(NUM_ROWS) < 0.7, np.nan, rng.random(NUM_ROWS)),
        "constant": np.full(NUM_ROWS, 0.1),
        "absent": np.full(NUM_ROWS, np.nan),
    }


@pytest.fixture(scope="module")
def rows(spark, columns):
    arrow_columns = {
        name: pa.array(values, from_pandas=True) for name, values in columns.items()
    }
    return materialize(
        spark.createDataFrame(
            pa.table({"id": np.arange(NUM_ROWS), **arrow_columns})
        ).repartition(3),
        "numbers",
    )


@pytest.mark.parametrize("divided", [False, True], ids=["one block", "many blocks"])
def test_summary_statistics_match_numpy(request, rows, columns, divided):
    if divided:
        request.getfixturevalue("tiny_blocks")
    *summaries, empty_summary = describe(
        rows, list(columns), [*SUBSETS, "boolean(null)"]
    )
    assert empty_summary == {}
    for summary, predicate in zip(summaries, SUBSETS.values()):
        subset = {
            name: values[predicate(np.arange(NUM_ROWS))]
            for name, values in columns.items()
        }
        assert list(summary) == [
            name for name, values in subset.items() if not np.isnan(values).all()
        ]
        for name, stats in summary.items():
            values = subset[name][~np.isnan(subset[name])]
            assert (stats.count, stats.nulls) == (
                len(values),
                len(subset[name]) - len(values),
            )
            assert (stats.mean, stats.variance) == pytest.approx(
                (values.mean(), values.var()), rel=1e-8
            )
            assert stats.median == np.median(values)
            distinct = np.unique(values)
            quantiles = np.quantile(values, np.arange(1, BINS) / BINS, method="lower")
            is_bin_end = np.isin(distinct[:-1], quantiles) | (len(distinct) <= BINS)
            assert list(stats.edges) == list(
                (distinct[:-1] + distinct[1:])[is_bin_end] / 2
            )
        assert summary["constant"].variance == 0


def test_feature_values_are_split_across_tasks(rows, tiny_blocks, monkeypatch):
    max_block_sizes = []
    original_by_block = distributions._by_block

    def record_max_block_size(blocks_df, block_fn):
        max_block_sizes.append(
            blocks_df.groupBy("feature", "block")
            .count()
            .selectExpr("max(count)")
            .first()[0]
        )
        return original_by_block(blocks_df, block_fn)

    monkeypatch.setattr(distributions, "_by_block", record_max_block_size)
    describe(rows, ["spread"], ["true"])
    assert len(max_block_sizes) == 2 and max(max_block_sizes) < NUM_ROWS / 10


def test_counts_distinct_values_for_rows_grouped_by_subset_membership():
    rng = np.random.default_rng(0)
    column = rng.choice([-1.5, 0.0, 7.0, np.inf, np.nan], 500)
    subset_masks = rng.random((3, 500)) < 0.5
    values, counts = distributions._count_distinct_values(
        column, list(distributions.group_rows_by_flags(subset_masks))
    )
    expected, inverse_indices = np.unique(column, return_inverse=True)
    np.testing.assert_array_equal(values, expected)
    np.testing.assert_array_equal(
        counts, [np.bincount(inverse_indices, mask) for mask in subset_masks]
    )
