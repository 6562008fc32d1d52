"""Persisted observation table, updated incrementally from each week's register entries and donor master."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField, StructType

from donorkeep.frames import aggregate_scalar, union_by_name, aggregate_by
from donorkeep.functions.literals import date_literal
from donorkeep.operators import labels
from donorkeep.operators.history import donation_history
from donorkeep.operators.observations import OBSERVATION_SCHEMA, with_change_type
from donorkeep.operators.skew import BusyDonors
from donorkeep.parallel import run_concurrently
from donorkeep.settings import DEFAULT_WINDOWS, TARGETS, LabelWindows
from donorkeep.sources.key_ranges import covering
from donorkeep.sources.key_sieve import sift
from donorkeep.sources.keyed_table import KeyedTable
from donorkeep.sources.schemas import DATE
from donorkeep.sources.storage import Scratch
from donorkeep.streaming.ledger import (
    Changes,
    DonationLedger,
    DonorLog,
    latest_known_day,
    moved_horizon,
    recorded_horizon,
)

# Also store the next donation date so that censored labels can be resolved without reading the donor's history.
_SCHEMA = StructType(
    [*OBSERVATION_SCHEMA.fields, StructField("next_donation_date", DATE)]
)


def split_last_week(register: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split the register into (older, recent) entries.

    Recent entries were entered less than seven days before the latest one. Null timestamps count as older.
    """
    cutoff = aggregate_scalar(register, "string(max(entered_at) - interval 7 days)")
    is_recent = "false" if cutoff is None else f"entered_at > timestamp_ntz'{cutoff}'"
    return register.filter(f"entered_at is null or not {is_recent}"), register.filter(
        is_recent
    )


class ObservationStore:
    """Incrementally maintained observation table.

    After every merge, the table matches a full rebuild from the cleaned ``donors`` and all entries so far.

    A merge first commits entries to the donation ledger and records donor master changes, then updates the
    observations to that version. If it is interrupted, the previous observations remain readable and any later
    merge completes the update. Merging the same entries and donor records again is idempotent.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        donors: DataFrame,
        windows: LabelWindows = DEFAULT_WINDOWS,
    ):
        self.spark = spark
        self.donors = donors
        self.windows = windows
        self.ledger = DonationLedger(spark, f"{folder}/merged_donations")
        self.log = DonorLog(spark, f"{folder}/merged_donations_by_donor")
        self.cards = KeyedTable(
            spark, f"{folder}/merged_cards", donors.schema, ["donor_id"]
        )
        self.table = KeyedTable(
            spark,
            f"{folder}/observations",
            _SCHEMA,
            ["donation_id"],
            order=["anchor_date"],
        )

    def read(self, as_of: int | None = None) -> DataFrame:
        return self.table.read(as_of).drop("next_donation_date")

    def read_marked(self, since: int) -> DataFrame:
        """Read observations with a ``change_kind`` relative to version ``since``, comparing only rows written later."""
        untouched, written, replaced = (
            df.drop("next_donation_date") for df in self.table.compared_with(since)
        )
        # A null ID never matches a previous row, so it counts as an insert.
        untouched = untouched.selectExpr(
            "*", "if(donation_id is null, 'inserted', 'unchanged') as change_kind"
        )
        return with_change_type(written, replaced).unionByName(untouched)

    def merge(self, entries: DataFrame) -> int:
        """Merge the donors and raw register entries (which may be empty) and return the new version."""
        version = max(self.ledger.table.versions(), default=-1) + 1
        self.ledger.accept(entries, version)
        run_concurrently(
            self.spark,
            [lambda: self._extend_log(version), lambda: self._record_cards(version)],
        )
        if self.table.versions():
            with Scratch(self.spark) as scratch:
                self._apply(version, scratch)
        else:
            self._build(version)
        return version

    def _extend_log(self, version: int) -> None:
        for pending_version in range(
            max(self.log.table.versions(), default=-1) + 1, version + 1
        ):
            self.log.absorb(self.ledger.changes([pending_version]), pending_version)

    def _record_cards(self, version: int) -> None:
        existing = self.cards.read()
        self.cards.commit(
            version,
            self.donors.subtract(existing),
            existing.join(self.donors, "donor_id", "left_anti"),
        )

    def _build(self, version: int) -> None:
        log_df = self.log.read()
        horizon, hot_keys = run_concurrently(
            self.spark,
            [
                lambda: latest_known_day(log_df, self.donors),
                lambda: BusyDonors.find(self.log.table.unmerged()),
            ],
        )
        observations = labels.with_labels(
            donation_history(log_df, self.donors, hot_keys), horizon, self.windows
        )
        self.table.commit(version, observations, notes={"horizon": horizon})

    def _touched_donors(self, changes: Changes, applied_version: int) -> DataFrame:
        """Return each affected donor's earliest change date as ``changed_from``.

        An inserted, updated or deleted donor record invalidates that donor's entire history.
        """
        changed_donors = self.cards.touched(
            [version for version in self.cards.versions() if version > applied_version]
        )
        full_rebuilds = changed_donors.selectExpr(
            "donor_id", f"{date_literal(date.min)} as changed_from"
        )
        return aggregate_by(
            changes.earliest_per_donor().union(full_rebuilds),
            ["donor_id"],
            "min(changed_from) as changed_from",
        )

    def _apply(self, version: int, scratch: Scratch) -> None:
        """Rewrite the rows that pending versions may have changed, without reading unaffected donors' histories."""
        applied_version = self.table.versions()[-1]
        log_df = self.log.read()
        changes = self.ledger.changes(range(applied_version + 1, version + 1))
        affected_donors = scratch.store(
            self._touched_donors(changes, applied_version), "touched-donors"
        )
        key_range_filter = covering(affected_donors, "donor_id")
        candidates = scratch.store(
            sift(log_df.filter(key_range_filter), affected_donors, "donor_id")[0],
            "histories",
        )
        hot_keys = BusyDonors.find(candidates)
        known_donors = self.donors.filter(key_range_filter)
        affected_donations = hot_keys.join(
            candidates, affected_donors.select("donor_id"), "left_semi"
        )

        upserts = donation_history(
            affected_donations, known_donors.join(affected_donors, "donor_id"), hot_keys
        ).filter(labels.affected_by_change("changed_from"))
        deletes = union_by_name(
            [
                changes.displaced,
                hot_keys.join(
                    affected_donations, known_donors.select("donor_id"), "left_anti"
                ),
            ]
        )
        old_horizon = recorded_horizon(self.table, version)
        new_horizon = moved_horizon(
            old_horizon, Changes(affected_donations, deletes), log_df, self.donors
        )
        if new_horizon != old_horizon:
            upserts = scratch.store(upserts, "rebuilt-observations")
            replaced_ids = upserts.select("donation_id").union(
                deletes.select("donation_id")
            )
            rows_to_relabel = self.table.read().filter(
                labels.censoring_changes(old_horizon, new_horizon, self.windows)
            )
            upserts = union_by_name(
                [
                    upserts,
                    rows_to_relabel.drop(*TARGETS).join(
                        replaced_ids, "donation_id", "left_anti"
                    ),
                ]
            )
        self.table.commit(
            version,
            labels.with_labels(upserts, new_horizon, self.windows),
            deletes,
            {"horizon": new_horizon},
        )
