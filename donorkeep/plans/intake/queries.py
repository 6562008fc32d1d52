"""Queries that clean and profile the input sheets."""

from pyspark.sql import DataFrame, SparkSession

from donorkeep.frames import union_by_name
from donorkeep.jobs import reports
from donorkeep.operators import cleaning
from donorkeep.sources import files
from donorkeep.sources.storage import output_folder
from donorkeep.sources.tables import export_sheets, load_sheets, read_table
from donorkeep.workbook import Workbook


def clean_donors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate donors, keeping the first record, then parse dates and age and normalize categorical values."""
    return cleaning.clean_donors(read_table(spark, data_dir, "donor_master"))


def clean_donations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate donations, keeping the first record, then parse date and units and normalize categorical values."""
    return cleaning.clean_donations(read_table(spark, data_dir, "donation_register"))


def aligned_donations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cleaned donations with a match in the donor master. These feed all downstream analysis."""
    return Workbook.read(spark, data_dir).aligned()


def ordered_donation_log(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the cleaned register to Parquet, sorted by donor, date and ID. File names follow the sort order."""
    donations = clean_donations(spark, data_dir).select(
        "donation_id", "donor_id", "donation_date", "units_collected"
    )
    log_df = cleaning.sort_donation_log(donations).select(
        "donation_id", "log_position", *donations.columns[1:]
    )
    path = f"{output_folder(spark, output_dir)}/ordered_donation_log"
    files.write_parquet(log_df, path)
    return files.read_parquet(spark, path, log_df.schema)


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report row counts, duplicates, orphans, inactive donors, nulls and date range before and after cleaning."""
    return reports.quality_report(Workbook.read(spark, data_dir))


def data_dictionary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish keys, data types, row counts and null counts for every column of the two cleaned tables."""
    path = f"{output_folder(spark, output_dir)}/data_dictionary.json"
    return reports.publish_data_dictionary(Workbook.read(spark, data_dir).store(), path)
