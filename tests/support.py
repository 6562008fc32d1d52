"""Shared test helpers for locating data folders, building small tables and comparing results."""

import contextlib
import io
import math
import os
import threading
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from donorkeep.plans import plain_sql
from donorkeep.sources.schemas import SHEET_SCHEMAS, TABLE_SCHEMAS


def get_data_folder(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def make_arrow_table(table_name: str, rows: Iterable[dict]) -> pa.Table:
    """Build an input table from partial rows. Omitted fields are null; `sheet_row` defaults to the row number."""
    if table_name in SHEET_SCHEMAS:
        rows = [
            {"sheet_row": row_number} | row
            for row_number, row in enumerate(rows, start=1)
        ]
    return pa.Table.from_pylist(list(rows), to_arrow_schema(TABLE_SCHEMAS[table_name]))


def write_tables(folder: Path, **rows: Iterable[dict]) -> str:
    """Write all input tables as Parquet and return the folder path. Unspecified tables are empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for table_name in TABLE_SCHEMAS:
        pq.write_table(
            make_arrow_table(table_name, rows.get(table_name, [])),
            folder / f"{table_name}.parquet",
        )
    return str(folder)


def make_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def run_reference_sql(folder: str, query_name: str) -> pa.Table:
    """Run a query's reference SQL in DuckDB against the tables in `folder`."""
    with duckdb.connect() as connection:
        for table_name in TABLE_SCHEMAS:
            connection.read_parquet(f"{folder}/{table_name}.parquet").create_view(
                table_name
            )
        return connection.sql(plain_sql.statement(query_name)).to_arrow_table()


def _sort_rows(table: pa.Table) -> list[tuple]:
    non_float_indices = [
        i
        for i, field in enumerate(table.schema)
        if not pa.types.is_floating(field.type)
    ]
    rows = zip(*[column.to_pylist() for column in table.columns])
    return sorted(
        rows, key=lambda row: [(row[i] is None, row[i]) for i in non_float_indices]
    )


def _is_close(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-10)
    return left == right


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns, types and rows match, ignoring row order and floating-point rounding."""
    actual, expected = (
        data.toArrow() if isinstance(data, DataFrame) else data
        for data in (actual, expected)
    )
    assert [(field.name, field.type.id) for field in actual.schema] == [
        (field.name, field.type.id) for field in expected.schema
    ], f"{actual.schema} is not {expected.schema}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows instead of {expected.num_rows}"
    for actual_row, expected_row in zip(_sort_rows(actual), _sort_rows(expected)):
        assert actual_row == expected_row or all(
            map(_is_close, actual_row, expected_row)
        ), f"{actual_row} is not {expected_row}"


def collect_by_key(df: DataFrame, *key_cols: str) -> dict:
    """Collect rows into a dict keyed by `key_cols`, asserting that the key is unique."""
    rows = df.collect()
    rows_by_key = {
        (
            row[key_cols[0]]
            if len(key_cols) == 1
            else tuple(row[name] for name in key_cols)
        ): row
        for row in rows
    }
    assert len(rows_by_key) == len(rows), "the key is not unique"
    return rows_by_key


def to_pandas(df: DataFrame) -> pd.DataFrame:
    return df.toArrow().to_pandas()


def compute_pairwise_auc(labels: Sequence[int], scores: Sequence[float]) -> float:
    """Compute ROC-AUC by comparing every positive with every negative."""
    labels = np.asarray(labels)
    scores = np.asarray(scores, dtype=float)
    return float(
        np.mean(np.sign(scores[labels == 1, None] - scores[labels == 0]) + 1) / 2
    )


def read_csv_folder(folder: Path) -> pd.DataFrame:
    """Read a folder's CSV files in filename order, as a non-Spark consumer would."""
    return pd.concat(
        [pd.read_csv(path) for path in sorted(folder.glob("*.csv"))], ignore_index=True
    )


@contextlib.contextmanager
def losing_shuffle_output(spark: SparkSession) -> Iterator[Callable[[], bool]]:
    """Simulate executor loss by repeatedly unregistering all shuffle output.

    The interval grows exponentially so that every stage eventually completes. Fails unless a stage was retried.
    Yields a function that short workloads can poll to check whether a retry has happened yet.
    """
    output_tracker = spark._jsc.sc().env().mapOutputTracker()
    status_tracker = spark.sparkContext.statusTracker()
    earlier_job_ids = set(status_tracker.getJobIdsForGroup())
    stop_event = threading.Event()

    def drop_shuffle_output() -> None:
        interval = 1.0
        while not stop_event.wait(interval := 1.15 * interval):
            output_tracker.removeOutputsOnExecutor(spark._jsc.sc().env().executorId())

    def has_retried_stage() -> bool:
        jobs = filter(
            None,
            map(
                status_tracker.getJobInfo,
                set(status_tracker.getJobIdsForGroup()) - earlier_job_ids,
            ),
        )
        stages = filter(
            None,
            (
                status_tracker.getStageInfo(stage_id)
                for job in jobs
                for stage_id in job.stageIds
            ),
        )
        return any(stage.currentAttemptId > 0 for stage in stages)

    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(drop_shuffle_output)
        try:
            yield has_retried_stage
        finally:
            stop_event.set()
    future.result()
    assert has_retried_stage(), "no stage was run again"


def get_physical_plan(df: DataFrame) -> str:
    with contextlib.redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()
