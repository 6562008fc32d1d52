"""Test that streaming tables match the batch result regardless of arrival order, failures and restarts."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from donorkeep import Workbook, cli
from donorkeep.streaming.observation_store import ObservationStore, split_last_week
from tests.support import assert_same_rows, write_tables


def stop(*_):
    raise RuntimeError("stopped on purpose")


def run_out_of_order_stream_with_failure(
    source_path: str,
    input_dir: Path,
    command: list[str],
    last_stage_cls: type,
    monkeypatch,
) -> None:
    """Stream two input files, injecting one failure after the second is stored and then restarting.

    The latest rows arrive first, so every duplicate replaces a stored row. The third row is delayed; in the
    register it retracts the donation that set the observation horizon.
    """
    rows = pq.read_table(source_path)
    rows, midpoint = (
        rows.sort_by([(rows.column_names[0], "descending")]),
        len(rows) // 2,
    )
    input_dir.mkdir()
    pq.write_table(rows.take([0, 1, *range(3, midpoint)]), input_dir / "first.parquet")
    cli.main(command)

    pq.write_table(
        rows.take([2, *range(midpoint, len(rows))]), input_dir / "second.parquet"
    )
    original_absorb = last_stage_cls.absorb
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="on purpose"
    ):
        patch.setattr(
            last_stage_cls, "absorb", lambda *args: stop(original_absorb(*args))
        )
        cli.main(command)
    cli.main(command)


def test_weekly_merge_is_atomic_and_idempotent(
    spark, awkward_dir, tmp_path, monkeypatch
):
    workbook = Workbook.read(spark, awkward_dir)
    history_df, last_week_df = split_last_week(workbook.register)
    store = ObservationStore(spark, str(tmp_path), workbook.donors)
    store.merge(history_df)

    with monkeypatch.context() as patch, pytest.raises(
        RuntimeError, match="on purpose"
    ):
        patch.setattr(store.table, "commit", stop)
        store.merge(last_week_df)
    assert_same_rows(store.read(), Workbook(workbook.master, history_df).observations())

    store.merge(last_week_df)
    assert_same_rows(store.read(), workbook.observations())
    assert store.table.upserts([store.merge(last_week_df)]).isEmpty()
    assert_same_rows(store.read(), workbook.observations())


def test_merge_handles_late_updated_and_deleted_donor_records(
    spark, tmp_path, monkeypatch
):
    # N has the latest donation overall, so N's master record also determines whether A's labels are known.
    donations = [
        ("A", "2023-01-01"),
        ("N", "2023-02-01"),
        ("A", "2023-03-01"),
        ("N", "2024-06-01"),
    ]
    register = [
        {"donation_id": f"B{n}", "donor_id": donor, "donation_date": day}
        for n, (donor, day) in enumerate(donations)
    ]
    master_snapshots = {
        "first": {"A": "30"},
        "late card": {"A": "30", "N": "40"},
        "corrected card": {"A": "61", "N": "40"},
        "removed card": {"A": "61"},
    }
    for snapshot_name, ages in master_snapshots.items():
        master = [{"donor_id": donor, "age": age} for donor, age in ages.items()]
        data_dir = write_tables(
            tmp_path / snapshot_name, donor_master=master, donation_register=register
        )
        command = ["merge", data_dir, str(tmp_path / "store")]
        if snapshot_name == "corrected card":
            with monkeypatch.context() as patch, pytest.raises(
                RuntimeError, match="on purpose"
            ):
                patch.setattr(ObservationStore, "_apply", stop)
                cli.main(command)
        cli.main(command)
        workbook = Workbook.read(spark, data_dir)
        assert_same_rows(
            ObservationStore(spark, command[-1], workbook.donors).read(),
            workbook.observations(),
        )
