"""Access input tables by name from a directory with one ``<table>.<format>`` file or dataset per table."""

from collections.abc import Iterable, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from donorkeep.parallel import run_concurrently
from donorkeep.sources import files, storage
from donorkeep.sources.schemas import SHEET_SCHEMAS, TABLE_SCHEMAS

_READERS = {
    "parquet": files.read_parquet,
    "csv": files.read_csv,
    "json": files.read_json,
}


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a table with its declared schema from the first available format: Parquet, CSV or JSON."""
    for file_format, reader in _READERS.items():
        path = f"{folder}/{name}.{file_format}"
        if storage.exists(spark, path):
            return reader(spark, path, TABLE_SCHEMAS[name])
    raise FileNotFoundError(f"Table {name} is missing from {folder}")


def load_sheets(
    spark: SparkSession, folder: str, names: Iterable[str] = tuple(SHEET_SCHEMAS)
) -> dict[str, DataFrame]:
    """Load the given workbook sheets (all six by default), keyed by name."""
    return {name: read_table(spark, folder, name) for name in names}


def load_donors_and_donations(
    spark: SparkSession, folder: str
) -> tuple[DataFrame, DataFrame]:
    """Load the raw donor master and donation register. The other sheets are not required."""
    return read_table(spark, folder, "donor_master"), read_table(
        spark, folder, "donation_register"
    )


def export_sheets(
    spark: SparkSession, sheets: Mapping[str, DataFrame], folder: str
) -> None:
    """Export each sheet unchanged as a CSV dataset that ``load_sheets`` can read."""
    run_concurrently(
        spark,
        [
            partial(files.write_csv, sheet, f"{folder}/{name}.csv")
            for name, sheet in sheets.items()
        ],
    )


def stored_donor_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Materialize the donor master's sorted, distinct IDs once for lookups from every micro-batch."""
    donor_ids = read_table(spark, folder, "donor_master").select("donor_id").distinct()
    return storage.materialize(
        donor_ids.orderBy("donor_id"), "donor-ids", **storage.SMALL_PAGE_OPTIONS
    )
