"""Queries that split the labelled rows, fit the feature encoding and train models."""

from pyspark.sql import DataFrame, SparkSession

from donorkeep.functions.numbers import predicted_class
from donorkeep.models import classifiers, encoding, training
from donorkeep.models.classifiers import ModelSpec
from donorkeep.models.fitted import FittedModel
from donorkeep.operators import splits
from donorkeep.operators.labels import labelled_rows
from donorkeep.operators.observations import (
    ALL_FEATURES,
    latest_per_donor,
    model_matrix,
)
from donorkeep.operators.outreach import PROBABILITY
from donorkeep.settings import CHURNED, RETAINED
from donorkeep.sources.storage import output_folder
from donorkeep.workbook import Workbook

_LABEL_COLUMNS = ("target_name", "donation_id", "label")


def _load_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    return Workbook.read(spark, data_dir).observations()


def _stored_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    return Workbook.read(spark, data_dir).stored_observations()


def _stored_labels(spark: SparkSession, data_dir: str, *keys: str) -> DataFrame:
    columns = ["donation_id", *keys]
    return labelled_rows(
        Workbook.read(spark, data_dir).stored_observations(columns), columns
    )


def stratified_holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold out exactly 20% of each target's labelled donations, stratified by class."""
    return splits.stratified_split(_stored_labels(spark, data_dir)).select(
        *_LABEL_COLUMNS, "split_name", "class_test_rows"
    )


def stratified_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign the training rows to five shuffled, stratified folds."""
    split_df = splits.stratified_split(_stored_labels(spark, data_dir))
    return split_df.select(*_LABEL_COLUMNS, "split_name", "fold_no", "class_train_rows")


def split_positive_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row counts and positive rates for the stratified train and test sets. The rates should match."""
    return splits.split_sizes(stratified_holdout_split(spark, data_dir))


def donor_holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold out exactly 20% of each target's donors, so that no donor appears in both train and test."""
    split_df = splits.donor_split(_stored_labels(spark, data_dir, "donor_id"))
    return split_df.select(
        "target_name", "donation_id", "donor_id", "label", "split_name", "test_donors"
    )


def explanation_sample(
    spark: SparkSession, data_dir: str, sizes: tuple[int, int] = (500, 5000)
) -> DataFrame:
    """Sample labelled donations per target (500 and 5,000 by default) for plotting or manual inspection."""
    largest_sample = splits.draw_sample(_stored_labels(spark, data_dir), max(sizes))
    samples = largest_sample.selectExpr(
        "*", f"explode(array{sizes}) as sample_size"
    ).filter("draw_no <= sample_size")
    return samples.select(
        "target_name",
        "sample_size",
        "draw_no",
        "donation_id",
        "label",
        "population_rows",
    )


def numeric_feature_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the median imputation value and standard scaling parameters for each numeric feature."""
    observations = Workbook.read(spark, data_dir).stored_observations(
        ALL_FEATURES.numeric
    )
    return encoding.numeric_statistics(
        observations.filter(f"{RETAINED} is not null"), ALL_FEATURES.numeric
    )


def category_feature_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mode imputation value and one-hot columns for each categorical feature."""
    labelled_df = _load_observations(spark, data_dir).filter(f"{RETAINED} is not null")
    return encoding.category_levels(
        encoding.category_counts(labelled_df, ALL_FEATURES.text)
    )


def approx_feature_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate feature medians per target using a quantile sketch."""
    matrix = model_matrix(_load_observations(spark, data_dir))
    return encoding.approximate_medians(matrix, ALL_FEATURES.numeric, ["target_name"])


def encoded_donor_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute, scale and encode each donor's latest snapshot using an encoder fitted on rows with a retention label."""
    observations = _stored_observations(spark, data_dir)
    encoder = encoding.fit_encoding(
        model_matrix(observations, targets=[RETAINED]), ALL_FEATURES
    )
    return encoder.long_format(latest_per_donor(observations), "donor_id")


def _train(
    spark: SparkSession,
    data_dir: str,
    target: str,
    spec: ModelSpec,
    trees: int | None = None,
) -> DataFrame:
    (resolved_spec,) = classifiers.with_tree_count([spec], trees)
    return training.train_and_predict(
        _stored_observations(spark, data_dir), target, resolved_spec
    )


def train_logistic_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a class-balanced logistic regression for retention and score every labelled donation."""
    return _train(spark, data_dir, RETAINED, classifiers.LOGISTIC_REGRESSION)


def train_random_forest(
    spark: SparkSession, data_dir: str, trees: int | None = None
) -> DataFrame:
    """Train a class-balanced random forest for churn and score every labelled donation."""
    return _train(spark, data_dir, CHURNED, classifiers.RANDOM_FOREST, trees)


def train_boosted_subsampled(
    spark: SparkSession, data_dir: str, trees: int | None = None
) -> DataFrame:
    """Train unweighted boosted trees with row and column sampling for retention and score every labelled donation."""
    return _train(spark, data_dir, RETAINED, classifiers.BOOSTED_SUBSAMPLED, trees)


def train_boosted_leaf_limited(
    spark: SparkSession, data_dir: str, trees: int | None = None
) -> DataFrame:
    """Train class-balanced boosted trees for retention and score every labelled donation.

    The trees have a limited leaf count and a minimum leaf size.
    """
    return _train(spark, data_dir, RETAINED, classifiers.BOOSTED_LEAF_LIMITED, trees)


def train_boosted_balanced(
    spark: SparkSession, data_dir: str, trees: int | None = None
) -> DataFrame:
    """Train class-balanced boosted trees for churn and score every labelled donation."""
    return _train(spark, data_dir, CHURNED, classifiers.BOOSTED_BALANCED, trees)


def logistic_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the coefficients of the regularized, class-balanced logistic regression for retention."""
    return training.logistic_coefficients(
        _stored_observations(spark, data_dir), RETAINED
    )


def cross_validate_model(
    spark: SparkSession,
    data_dir: str,
    spec: ModelSpec = classifiers.LOGISTIC_REGRESSION,
) -> DataFrame:
    """Evaluate a churn model on six metrics with 5-fold cross-validation, refitting the encoder and model per fold."""
    split_df = training.row_level_split(
        _stored_observations(spark, data_dir), [CHURNED]
    )
    return training.cross_validate(split_df, CHURNED, spec)
