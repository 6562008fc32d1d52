import math
from fractions import Fraction

import pytest

from donorkeep.operators import splits
from donorkeep.plans.training import queries
from tests.support import assert_same_rows, make_dataframe, to_pandas, run_reference_sql

# Row counts for labels 0 and 1, per target.
CLASS_SIZES = {
    "large": (2003, 704),
    "even": (3, 3),
    "one class": (0, 7),
    "one row": (1, 0),
}


@pytest.fixture(scope="module")
def matrix(spark):
    """Build a skewed model matrix in which a third of the rows belong to one donor."""
    rows = [
        (target, f"B{index:05d}", f"D{index // 4 if index % 3 else 0}", label)
        for target, (negatives, positives) in CLASS_SIZES.items()
        for index, label in enumerate([0] * negatives + [1] * positives)
    ]
    return make_dataframe(
        spark,
        rows,
        "target_name string, donation_id string, donor_id string, label int",
    )


@pytest.mark.parametrize(
    ("sizes", "quotas"),
    [([2003, 704], [401, 141]), ([1, 1], [1, 0]), ([1, 3], [0, 1]), ([0, 7], [0, 2])],
)
def test_class_quotas_use_largest_remainder_method(sizes, quotas):
    assert splits.class_quotas(sizes, splits.TEST_SHARE) == quotas


def test_stratified_split_and_folds_have_exact_sizes(matrix):
    for target, rows in to_pandas(splits.stratified_split(matrix)).groupby(
        "target_name"
    ):
        sizes = list(CLASS_SIZES[target])
        assert len(rows) == sum(sizes)
        assert (rows.fold_no.isna() == (rows.split_name == "test")).all()
        for label, class_rows in rows.groupby("label"):
            quota = splits.class_quotas(sizes, splits.TEST_SHARE)[label]
            assert (
                set(class_rows.class_test_rows)
                == {quota}
                == {(class_rows.split_name == "test").sum()}
            )
            assert set(class_rows.class_train_rows) == {sizes[label] - quota}
        for subset in (rows, rows[rows.label == 0], rows[rows.label == 1]):
            fold_sizes = [(subset.fold_no == fold).sum() for fold in range(1, 6)]
            assert max(fold_sizes) - min(fold_sizes) <= 1


def test_stratified_split_is_uniform_across_id_ranges(matrix):
    rows = to_pandas(splits.stratified_split(matrix).where("target_name = 'large'"))
    assert (
        (rows.split_name == "test")
        .groupby(rows.donation_id.str[:3])
        .mean()
        .between(0.15, 0.25)
        .all()
    )


@pytest.mark.parametrize("share", [Fraction(1, 5), Fraction(2, 3)])
def test_donor_split_assigns_each_donor_to_one_split(matrix, share):
    for target, rows in to_pandas(splits.donor_split(matrix, share)).groupby(
        "target_name"
    ):
        assert len(rows) == sum(CLASS_SIZES[target])
        assert (rows.groupby("donor_id").split_name.nunique() == 1).all()
        test_donor_count = rows[rows.split_name == "test"].donor_id.nunique()
        assert (
            set(rows.test_donors)
            == {test_donor_count}
            == {math.ceil(share * rows.donor_id.nunique())}
        )


@pytest.mark.parametrize("size", [1, 6, 500])
def test_sample_selects_rows_with_lowest_hashes(matrix, size):
    hash_expr = splits.random_hash("donation_id", "sample")
    ranked_df = matrix.selectExpr(
        "*",
        f"row_number() over (partition by target_name order by {hash_expr}) as draw_no",
        "count(*) over (partition by target_name) as population_rows",
    )
    assert_same_rows(
        splits.draw_sample(matrix, size), ranked_df.where(f"draw_no <= {size}")
    )


@pytest.mark.parametrize("split", [splits.stratified_split, splits.donor_split])
def test_split_depends_on_seed_but_not_partitioning(matrix, split):
    assert_same_rows(split(matrix.repartition(7)), split(matrix.coalesce(1)))
    assert not split(matrix).subtract(split(matrix, seed=1)).isEmpty()


@pytest.mark.parametrize(
    "query", [queries.stratified_folds, queries.donor_holdout_split]
)
def test_split_queries_cover_every_labelled_row(spark, awkward_dir, query):
    key = ["target_name", "donation_id", "label"]
    assert_same_rows(
        query(spark, awkward_dir).select(*key),
        run_reference_sql(awkward_dir, "model_matrix").select(key),
    )


def test_explanation_samples_have_expected_sizes(spark, sample_dir):
    samples = to_pandas(queries.explanation_sample(spark, sample_dir)).groupby(
        ["target_name", "sample_size"]
    )
    assert len(samples) == 4
    for (_, size), rows in samples:
        assert sorted(rows.draw_no) == list(
            range(1, min(size, rows.population_rows.iloc[0]) + 1)
        )
        assert rows.donation_id.is_unique
