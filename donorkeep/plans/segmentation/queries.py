"""RFM (recency, frequency, units donated) segmentation queries."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from donorkeep.operators import segments
from donorkeep.workbook import Workbook

YEAR_END = date(2025, 12, 31)


def rfm_segments(
    spark: SparkSession, data_dir: str, as_of: date | None = None
) -> DataFrame:
    """Return each donor's RFM metrics, quartile scores and segment, by default as of the end of the donation log."""
    workbook = Workbook.read(spark, data_dir)
    return segments.with_demographics(workbook.segments(as_of), workbook.donors)


def rfm_recent_first_as_of(
    spark: SparkSession, data_dir: str, as_of: date = YEAR_END
) -> DataFrame:
    """Return segments as of a past date, with recency scored so that recent donors rank highest."""
    segments_df = Workbook.read(spark, data_dir).segments(as_of, recent_first=True)
    return segments_df.select(
        "donor_id", *segments.METRICS, *segments.SCORES, "segment"
    )


def segment_summary(
    spark: SparkSession, data_dir: str, as_of: date | None = None
) -> DataFrame:
    """Return the size and average metrics of each segment."""
    return segments.segment_summary(Workbook.read(spark, data_dir).segments(as_of))


def segment_distribution(
    spark: SparkSession, data_dir: str, as_of: date | None = None
) -> DataFrame:
    """Return the donor count and share per segment, in a fixed order, for the portfolio chart."""
    return segments.segment_distribution(Workbook.read(spark, data_dir).segments(as_of))


def segment_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return donor segment transitions between consecutive quarter ends."""
    workbook = Workbook.read(spark, data_dir)
    return segments.segment_migration(
        workbook.donations, workbook.donor_ids, workbook.horizon
    )


def approx_rfm_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the quartile boundaries of the three RFM metrics using a quantile sketch."""
    workbook = Workbook.read(spark, data_dir)
    return segments.approximate_quartiles(workbook.donor_totals(), workbook.horizon)
