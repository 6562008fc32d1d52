"""The donor master and donation register, with the derived tables that most analyses start from."""

from collections.abc import Callable, Sequence
from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from donorkeep.operators import cleaning, history, observations, segments
from donorkeep.operators.observations import COMPACT_COLUMNS, UNLABELLED_COLUMNS
from donorkeep.operators.skew import BusyDonors
from donorkeep.parallel import run_concurrently
from donorkeep.settings import DEFAULT_WINDOWS, LabelWindows, RunSettings
from donorkeep.sources.storage import materialize
from donorkeep.sources.tables import load_donors_and_donations


class Workbook:
    """Builds derived tables from a raw donor master and donation register.

    Tables are lazy plans over the raw inputs, so queries benefit from column pruning. The horizon and the hot-key
    donors are computed on first use and cached. A job that makes multiple passes should call ``store`` first.
    """

    def __init__(self, master: DataFrame, register: DataFrame):
        self.spark = master.sparkSession
        self.master = master
        self.register = register

    @classmethod
    def read(cls, spark: SparkSession, folder: str) -> "Workbook":
        return cls(*load_donors_and_donations(spark, folder))

    @cached_property
    def donors(self) -> DataFrame:
        return cleaning.clean_donors(self.master)

    @cached_property
    def donor_ids(self) -> DataFrame:
        return self.master.select("donor_id").distinct()

    @cached_property
    def donations(self) -> DataFrame:
        """The cleaned register, including undated donations and unknown donors."""
        return cleaning.clean_donations(self.register)

    @cached_property
    def busy_donors(self) -> BusyDonors:
        return BusyDonors.find(
            cleaning.parse_columns(self.register, cleaning.DONATION_PARSERS)
        )

    @cached_property
    def horizon(self) -> date | None:
        """The latest donation date among known donors."""
        return cleaning.find_horizon_from_sheets(self.master, self.register)

    def store(self, donation_columns: Sequence[str] = ("*",)) -> "Workbook":
        """Clean both inputs and materialize them in scratch storage for reuse by downstream steps.

        Pass ``donation_columns`` to read only the columns those steps need.
        """
        self.donors, self.donations, _ = run_concurrently(
            self.spark,
            [
                lambda: materialize(self.donors, "donors"),
                lambda: materialize(
                    self.donations.select(*donation_columns), "donations"
                ),
                lambda: self.busy_donors,
            ],
        )
        self.donor_ids = self.donors.select("donor_id")
        return self

    def aligned(self) -> DataFrame:
        """Return the cleaned donations whose donor is in the master."""
        return cleaning.filter_known_donor_donations(
            self.donations, self.donor_ids, self.busy_donors
        )

    def history(self) -> DataFrame:
        """Return unlabelled point-in-time features for every dated donation from a known donor."""
        return history.donation_history(self.donations, self.donors, self.busy_donors)

    def latest_history(self) -> DataFrame:
        """Return each donor's features as of their latest donation, for scoring."""
        return history.latest_history(self.donations, self.donors, self.busy_donors)

    def observations(self, windows: LabelWindows = DEFAULT_WINDOWS) -> DataFrame:
        """Build the modelling table: ``history`` with return and churn labels."""
        return self._labelled(self.history, windows)

    def snapshots(self, windows: LabelWindows = DEFAULT_WINDOWS) -> DataFrame:
        """Return the latest row of ``observations`` for each donor."""
        return self._labelled(self.latest_history, windows)

    def stored_observations(
        self,
        columns: Sequence[str] = UNLABELLED_COLUMNS,
        windows: LabelWindows = DEFAULT_WINDOWS,
    ) -> DataFrame:
        """Return the labels and the given ``columns`` of ``observations``, materialized for reuse."""
        return observations.stored_observations(self.history(), columns, windows)

    def stored_compact_observations(
        self, windows: LabelWindows = DEFAULT_WINDOWS
    ) -> DataFrame:
        """Build the compact modelling table, computing and materializing only the features it needs."""
        return observations.to_compact_observations(
            self.stored_observations(COMPACT_COLUMNS, windows)
        )

    def donor_totals(self, as_of: date | None = None) -> DataFrame:
        """Aggregate first and last date, donation count and units per known donor who had donated by ``as_of``."""
        return cleaning.join_known_donors(
            segments.donor_totals(self.donations, as_of), self.donor_ids
        )

    def segments(
        self, as_of: date | None = None, recent_first: bool = False
    ) -> DataFrame:
        """Return recency, frequency, units, their quartile scores and the segment; see ``segment_donors``."""
        return segments.segment_donors(
            materialize(self.donor_totals(as_of), "donor-totals"), as_of, recent_first
        )

    def run_observations(
        self, settings: RunSettings, columns: Sequence[str] = UNLABELLED_COLUMNS
    ) -> DataFrame:
        """Return the materialized observations for a training run, using its label windows and age groups."""
        observations_df = self.stored_observations(columns, settings.windows)
        return observations_df.withColumn(
            "age_group", expr(history.age_group("age", settings.age_groups))
        )

    def observations_and_segments(
        self, settings: RunSettings, columns: Sequence[str] = UNLABELLED_COLUMNS
    ) -> list[DataFrame]:
        """Concurrently compute ``run_observations`` and the segments as of the run's reference date."""
        steps = [
            lambda: self.run_observations(settings, columns),
            lambda: self.segments(settings.reference_date),
        ]
        return run_concurrently(self.spark, steps)

    def _labelled(
        self, build_history: Callable[[], DataFrame], windows: LabelWindows
    ) -> DataFrame:
        history_df, horizon = run_concurrently(
            self.spark, [build_history, lambda: self.horizon]
        )
        return observations.observations(history_df, horizon, windows)
