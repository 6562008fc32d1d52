import random
from datetime import date, datetime
from types import SimpleNamespace

import pytest

from donorkeep.sources import files, storage, tables
from donorkeep.sources.schemas import record
from tests.support import assert_same_rows, make_dataframe


def test_csv_round_trip_preserves_arbitrary_strings(spark, tmp_path):
    # Synthetic random strings built from characters that CSV parsers often mishandle.
    rng = random.Random(2)
    texts = [
        "".join(rng.choices("\"\\,\r\n \t#'aé\U0001fa78\0\ufeff", k=rng.randrange(6)))
        for _ in range(3000)
    ]
    texts.append("x" * 99_999)
    rows = [(rng.choice([text, None]), index, text) for index, text in enumerate(texts)]
    df = make_dataframe(spark, rows, "first string, number int, last string")
    files.write_csv(df, str(tmp_path / "texts"))
    assert_same_rows(files.read_csv(spark, str(tmp_path / "texts"), df.schema), df)


@pytest.mark.parametrize(
    ("write", "read"),
    [(files.write_csv, files.read_csv), (files.write_json, files.read_json)],
)
def test_round_trip_preserves_numeric_and_timestamp_precision(
    spark, tmp_path, write, read
):
    rows = [
        (0.1 + 0.2, 2**62, date(1, 1, 1), datetime(2024, 3, 31, 2, 30, 0, 123456)),
        (None, None, None, None),
    ]
    df = make_dataframe(spark, rows, "x double, n long, day date, at timestamp_ntz")
    write(df, str(tmp_path / "values"))
    assert {
        tuple(row) for row in read(spark, str(tmp_path / "values"), df.schema).collect()
    } == set(rows)


def test_write_csv_overwrites_only_previous_output(spark, tmp_path):
    for row_count in (3, 2):
        files.write_csv(spark.range(row_count), str(tmp_path / "output"))
    assert (
        files.read_csv(spark, str(tmp_path / "output"), spark.range(1).schema).count()
        == 2
    )
    with pytest.raises(FileExistsError):
        files.write_csv(spark.range(1), str(tmp_path))
    assert (tmp_path / "output").exists()


def test_missing_sheet_is_reported_only_when_required(spark, awkward_dir, tmp_path):
    sheets = tables.load_sheets(
        spark, awkward_dir, ["donor_master", "donation_register"]
    )
    tables.export_sheets(spark, sheets, str(tmp_path))
    for loaded_df, original_df in zip(
        tables.load_donors_and_donations(spark, str(tmp_path)), sheets.values()
    ):
        assert_same_rows(loaded_df, original_df)
    with pytest.raises(FileNotFoundError, match="patient_master"):
        tables.load_sheets(spark, str(tmp_path))


def test_list_names_returns_directory_entries(spark, tmp_path):
    assert (
        storage.list_names(spark, str(tmp_path))
        == storage.list_names(spark, str(tmp_path / "absent"))
        == []
    )
    names = ["a,b}", "plain", "{c d"]
    for name in names:
        (tmp_path / name).touch()
    assert storage.list_names(spark, str(tmp_path)) == names


def test_materialize_writes_to_checkpoint_dir(spark):
    materialized_df = storage.materialize(spark.range(3), "numbers")
    assert materialized_df.count() == 3
    assert all(
        storage.checkpoint_folder(spark) in path
        for path in materialized_df.inputFiles()
    )


def test_cluster_requires_explicit_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=storage.CHECKPOINT_SETTING):
        storage.checkpoint_folder(SimpleNamespace(sparkContext=context, conf={}))
