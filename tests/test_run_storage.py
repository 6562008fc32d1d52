"""Test that training and explanation runs keep no unnecessary data on disk."""

from pathlib import Path

import pytest

from donorkeep import Workbook
from donorkeep.models import classifiers, training
from donorkeep.settings import RETAINED
from donorkeep.sources.files import write_csv
from donorkeep.sources.storage import scratch_folder
from tests.support import assert_same_rows

(SMALL_BOOSTER,) = classifiers.with_tree_count([classifiers.BOOSTED_LEAF_LIMITED], 3)


@pytest.fixture(scope="module")
def observed(spark, sample_dir):
    return Workbook.read(spark, sample_dir).stored_observations()


def size(folder: Path) -> int:
    return sum(path.stat().st_size for path in folder.glob("part-*"))


def list_training_scratch_paths(spark) -> set[Path]:
    scratch_dir = Path(scratch_folder(spark, "probe").removeprefix("file:")).parent
    return {*scratch_dir.rglob("split-*"), *scratch_dir.rglob("bins-*")}


def test_single_fit_reads_stored_observations_without_copying(spark, observed):
    paths_before = list_training_scratch_paths(spark)
    spec = classifiers.LOGISTIC_REGRESSION
    predictions_df = training.train_and_predict(observed, RETAINED, spec).drop(
        "prediction"
    )
    assert list_training_scratch_paths(spark) == paths_before
    split_df = training.row_level_split(observed, [RETAINED])
    assert_same_rows(
        predictions_df,
        training.fit_model(split_df, RETAINED, spec)
        .score(split_df)
        .select(*predictions_df.columns),
    )
