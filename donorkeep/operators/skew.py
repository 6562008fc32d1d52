"""Skew handling for donor ids with too many rows for one task, such as a catch-all id for unregistered donors."""

from collections import Counter
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, lit, pmod, sequence, when

from donorkeep.functions.literals import nested_literal
from donorkeep.operators.blocks import RangeBlocks

LOG_ORDER = ("donor_id", "donation_date", "donation_id")


@dataclass(frozen=True)
class BusyDonors:
    """Skewed donor ids that fill at least two range blocks, and the boundaries for splitting their histories.

    Flagging a donor as skewed affects only partitioning, never results. Skewed keys can therefore be detected
    from the raw register, which can be read without a shuffle.
    """

    slices_per_donor: dict
    blocks: RangeBlocks

    @classmethod
    def find(cls, donations: DataFrame) -> "BusyDonors":
        blocks = RangeBlocks.fit(donations, LOG_ORDER)
        bounds_per_donor = Counter(bound.get("donor_id") for bound in blocks.cuts)
        slices = {
            donor: count + 1
            for donor, count in bounds_per_donor.items()
            if count > 2 and donor is not None
        }
        return cls(
            slices,
            replace(
                blocks,
                cuts=[
                    bound for bound in blocks.cuts if bound.get("donor_id") in slices
                ],
            ),
        )

    def __bool__(self) -> bool:
        return bool(self.slices_per_donor)

    def is_busy(self) -> Column:
        return col("donor_id").isin(list(self.slices_per_donor))

    def join(self, donations: DataFrame, lookup_df: DataFrame, how: str) -> DataFrame:
        """Join donations to a table with one row per donor, salting the join key for skewed donors."""
        if not self:
            return donations.join(lookup_df, "donor_id", how)
        num_slices = expr(
            f"{nested_literal(self.slices_per_donor, 'map<string, int>')}[string(donor_id)]"
        )
        num_salts = when(self.is_busy(), num_slices).otherwise(1)
        salted_df = donations.withColumn(
            "_salt", pmod(F.hash("donation_id"), num_salts)
        )
        replicated_df = lookup_df.withColumn(
            "_salt", explode(sequence(lit(0), num_salts - 1))
        )
        return salted_df.join(replicated_df, ["donor_id", "_salt"], how).drop("_salt")
