from donorkeep import Workbook
from donorkeep.operators.observations import COMPACT_COLUMNS, to_compact_observations
from tests.support import assert_same_rows


def test_compact_observations_store_only_required_columns(spark, awkward_dir):
    workbook = Workbook.read(spark, awkward_dir)
    stored_df = workbook.stored_compact_observations()
    assert_same_rows(stored_df, to_compact_observations(workbook.stored_observations()))
    assert set(spark.read.parquet(*stored_df.inputFiles()).columns) == {
        *COMPACT_COLUMNS,
        "next_donation_date",
    }
