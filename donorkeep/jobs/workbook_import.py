"""Import job: convert spreadsheet CSV exports into an input directory for the other jobs."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from donorkeep.functions.literals import string_array_literal
from donorkeep.operators.blocks import ROW_BITS
from donorkeep.parallel import run_concurrently
from donorkeep.sources import files, storage
from donorkeep.sources.schemas import SHEET_SCHEMAS

_REQUIRED_SHEETS = ("donor_master", "donation_register")


def read_export(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a sheet from a CSV file or directory, matching columns to ``schema`` by case-insensitive name.

    Schema columns missing from the export are null. If ``sheet_row`` is missing, rows are numbered by file
    name and position in the file. Each file is read by a single task, because cells may contain line breaks.
    """
    raw_df = spark.read.csv(
        path,
        header=True,
        escape='"',
        multiLine=True,
        enforceSchema=False,
        mode="FAILFAST",
    )
    file_names = sorted(file.rpartition("/")[2] for file in raw_df.inputFiles())
    file_index = (
        f"array_position({string_array_literal(file_names)}, _metadata.file_name) - 1"
    )
    row_id = f"shiftleft({file_index}, {ROW_BITS}) + (monotonically_increasing_id() & {2**ROW_BITS - 1}) + 1"
    source_exprs = {"sheet_row": row_id} | {
        name.lower(): name for name in raw_df.columns
    }
    return raw_df.selectExpr(
        *[
            f"cast({source_exprs.get(f.name, 'null')} as {f.dataType.simpleString()}) as {f.name}"
            for f in schema
        ]
    )


def run(spark: SparkSession, export_dir: str, input_dir: str) -> list[str]:
    """Convert each ``<sheet>.csv`` (case-insensitive) in ``export_dir`` to Parquet and return the sheet names."""
    entries = {entry.lower(): entry for entry in storage.list_names(spark, export_dir)}
    sheet_files = {
        name: entries[f"{name}.csv"]
        for name in SHEET_SCHEMAS
        if f"{name}.csv" in entries
    }
    for name in _REQUIRED_SHEETS:
        if name not in sheet_files:
            raise FileNotFoundError(f"Table {name} is missing from {export_dir}")

    def import_sheet(name: str) -> None:
        sheet = read_export(
            spark, f"{export_dir}/{sheet_files[name]}", SHEET_SCHEMAS[name]
        )
        files.write_parquet(sheet, f"{input_dir}/{name}.parquet")

    run_concurrently(spark, [partial(import_sheet, name) for name in sheet_files])
    return list(sheet_files)
