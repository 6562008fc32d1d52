"""Parse and deduplicate manually entered sheets into one typed row per donor and per donation."""

from collections.abc import Callable, Mapping
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last, desc

from donorkeep.frames import (
    first_per_key,
    listed,
    aggregate_scalar,
    union_by_name,
    aggregate_by,
)
from donorkeep.functions.cells import as_typed, parse_date, parse_number, tidy_text
from donorkeep.functions.literals import date_literal, string_array_literal
from donorkeep.operators.blocks import sort_with_index
from donorkeep.operators.skew import LOG_ORDER, BusyDonors

ColumnParsers = Mapping[str, Callable[[str], str]]

# The parser for each cleaned column, in output order. Ids are never modified.
DONOR_PARSERS: ColumnParsers = {
    "donor_id": as_typed,
    "gender": tidy_text,
    "age": parse_number,
    "blood_group": tidy_text,
    "registration_date": parse_date,
    "donation_frequency": tidy_text,
    "last_donation_date": parse_date,
    "donor_status": tidy_text,
}
DONATION_PARSERS: ColumnParsers = {
    "donation_id": as_typed,
    "donation_date": parse_date,
    "donor_id": as_typed,
    "blood_group": tidy_text,
    "units_collected": parse_number,
    "donation_type": tidy_text,
    "collection_source": tidy_text,
    "camp_id": as_typed,
}

_HORIZON_CANDIDATES = 8


def parse_columns(
    sheet: DataFrame, parsers: ColumnParsers, *keep_cols: str
) -> DataFrame:
    """Select the parsed columns, followed by ``keep_cols``. Parsers for columns missing from the sheet are skipped."""
    present = {name.lower() for name in sheet.columns}
    return sheet.selectExpr(
        *[
            f"{parse(name)} as {name}"
            for name, parse in parsers.items()
            if name in present
        ],
        *keep_cols,
    )


def deduplicate_by_key(sheet: DataFrame, key: str) -> DataFrame:
    """Keep the row with the lowest ``sheet_row`` per key. If that column is missing, order by all columns."""
    return first_per_key(
        sheet,
        key,
        "sheet_row" if "sheet_row" in sheet.columns else listed(sheet.columns),
    )


def clean_donors(master: DataFrame) -> DataFrame:
    """Keep the first record per donor, parse the dates and age, and normalize the text columns."""
    return parse_columns(deduplicate_by_key(master, "donor_id"), DONOR_PARSERS)


def clean_donations(register: DataFrame, *keep_cols: str) -> DataFrame:
    """Keep the first record per donation, parse the date and units, and normalize the text columns."""
    return parse_columns(
        deduplicate_by_key(register, "donation_id"), DONATION_PARSERS, *keep_cols
    )


def filter_dated(donations: DataFrame, as_of: date | None = None) -> DataFrame:
    """Keep donations with a non-null donor id and date, optionally only those on or before ``as_of``."""
    date_condition = "is not null" if as_of is None else f"<= {date_literal(as_of)}"
    return donations.filter(f"donor_id is not null and donation_date {date_condition}")


def filter_known_donor_donations(
    donations: DataFrame, donors: DataFrame, skewed_donors: BusyDonors
) -> DataFrame:
    """Keep donations whose donor is in the donor master."""
    return skewed_donors.join(donations, donors, "left_semi").selectExpr(
        *donations.columns
    )


def join_known_donors(summary: DataFrame, donors: DataFrame) -> DataFrame:
    """Filter pre-aggregated rows to known donors. With only a few rows per donor, this is cheaper and avoids skew.

    ``donors`` must have one row per donor. An inner join is used because Catalyst may push a semi join below the
    aggregation.
    """
    return summary.join(donors.select("donor_id"), "donor_id")


def last_donation_dates(donations: DataFrame) -> DataFrame:
    return aggregate_by(
        filter_dated(donations), ["donor_id"], "max(donation_date) as register_date"
    )


def find_horizon(donations: DataFrame, donors: DataFrame) -> date | None:
    """Return the latest donation date of any known donor, which marks the end of the observation period."""
    return aggregate_scalar(
        join_known_donors(last_donation_dates(donations), donors), "max(register_date)"
    )


def find_horizon_from_sheets(master: DataFrame, register: DataFrame) -> date | None:
    """Return ``find_horizon`` of the cleaned sheets, usually without cleaning or shuffling them.

    Checks the few most recent records and returns the date of the latest one that survives deduplication and
    has a known donor. Falls back to cleaning the sheets only if none qualifies.
    """
    entries = register.filter("donor_id is not null").selectExpr(
        f"{parse_date('donation_date')} as day",
        "string(donation_id)",
        "string(donor_id)",
        "sheet_row",
    )
    candidates = entries.orderBy(desc("day")).take(_HORIZON_CANDIDATES)

    def lookup_ids(sheet: DataFrame, key: str, ids: list[str]) -> DataFrame:
        matching_rows = sheet.filter(
            f"array_contains({string_array_literal(ids)}, string({key}))"
        )
        return matching_rows.selectExpr(
            f"'{key}' as kind", f"string({key}) as id", "sheet_row"
        )

    donation_ids = [entry[1] for entry in candidates]
    donor_ids = [entry[2] for entry in candidates]
    matches = union_by_name(
        [
            lookup_ids(register, "donation_id", donation_ids),
            lookup_ids(master, "donor_id", donor_ids),
        ]
    )
    first_rows = {
        row[:2]: row[2]
        for row in aggregate_by(matches, ["kind", "id"], "min(sheet_row)").collect()
    }
    for day, donation_id, donor_id, sheet_row in candidates:
        if (
            first_rows.get(("donation_id", donation_id)) == sheet_row
            and ("donor_id", donor_id) in first_rows
        ):
            return day
    return find_horizon(clean_donations(register), clean_donors(master))


def sort_donation_log(donations: DataFrame) -> DataFrame:
    """Sort donations by donor, date and id, nulls last, and add a 0-based ``log_position``."""
    return sort_with_index(
        donations, [asc_nulls_last(name) for name in LOG_ORDER], "log_position"
    )
