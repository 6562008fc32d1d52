"""Changes that are scattered over a store, and too many to broadcast, still shuffle little of it."""

import json
from datetime import date

import pytest

from donorkeep.frames import union_by_name
from donorkeep.operators.cleaning import clean_donations, clean_donors
from donorkeep.operators.observations import with_change_type
from donorkeep.sources.storage import materialize
from donorkeep.sources.tables import read_table
from donorkeep.streaming.observation_store import ObservationStore
from tests.support import assert_same_rows

DONATIONS, DONORS = 10_000, 500


@pytest.fixture
def register(spark, empty_dir):
    """Build a synthetic donation register in which every donor donates once a month."""
    synthetic_df = spark.range(DONATIONS).selectExpr(
        f"id + {DONATIONS} as sheet_row",
        "md5(string(id)) as donation_id",
        f"string(date_add(date'2023-01-01', 30 * int(id / {DONORS}))) as donation_date",
        f"md5(string(id % {DONORS})) as donor_id",
        "'1.5' as units_collected",
    )
    return materialize(
        union_by_name(
            [read_table(spark, empty_dir, "donation_register"), synthetic_df]
        ),
        "register",
    )


@pytest.fixture
def donors(spark, empty_dir, register):
    donor_master_df = union_by_name(
        [
            read_table(spark, empty_dir, "donor_master"),
            register.select("donor_id", "sheet_row"),
        ]
    )
    return materialize(clean_donors(donor_master_df), "donors")


@pytest.fixture
def rows_shuffled(spark, tmp_path_factory):
    """Return a function that runs an action with auto-broadcast disabled and counts shuffled rows from its event log."""

    def measure(action) -> int:
        sc = spark.sparkContext._jsc.sc()
        jvm = spark._jvm
        log_dir = tmp_path_factory.mktemp("events")
        log_conf = (
            sc.getConf()
            .set("spark.eventLog.compress", "false")
            .set("spark.eventLog.rolling.enabled", "false")
        )
        log_uri = jvm.java.net.URI(log_dir.as_uri())
        listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
            "step", jvm.scala.Option.empty(), log_uri, log_conf
        )
        listener.start()
        sc.listenerBus().waitUntilEmpty()
        sc.addSparkListener(listener)
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        try:
            action()
            sc.listenerBus().waitUntilEmpty()
        finally:
            spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
            sc.removeSparkListener(listener)
            listener.stop()
        events = map(json.loads, (log_dir / "step").read_text().splitlines())
        task_metrics = [
            event["Task Metrics"] for event in events if "Task Metrics" in event
        ]
        return sum(
            metrics["Shuffle Write Metrics"]["Shuffle Records Written"]
            for metrics in task_metrics
        )

    return measure


def test_change_detection_after_donor_merge_shuffles_few_stored_rows(
    spark, register, donors, tmp_path, rows_shuffled
):
    previous_donors_df = donors.filter("donor_id not like '%00'").selectExpr(
        "* except (age)",
        "if(donor_id like '%1b' or donor_id like '%2c', 50D, age) as age",
    )
    version = ObservationStore(
        spark, str(tmp_path), previous_donors_df.select(*donors.columns)
    ).merge(register)
    store = ObservationStore(
        spark, str(tmp_path), donors.filter("donor_id not like '%da'")
    )
    store.merge(register.limit(0))
    assert rows_shuffled(lambda: store.read_marked(version).toArrow()) < DONATIONS / 4
    actual = store.read_marked(version).toArrow()
    assert_same_rows(actual, with_change_type(store.read(), store.read(version)))
    assert (
        set(actual["change_kind"].to_pylist()) == {"inserted", "updated", "unchanged"}
        and len(actual) < DONATIONS
    )


def make_corrections(register, row_offset: int = DONATIONS):
    """Return a scattered 1% sample of the register with lower `sheet_row` values, changing the date on half of it."""
    date_expr = "if(sheet_row % 2 = 0, '2023-01-31', donation_date) as donation_date"
    corrections_df = register.filter("sheet_row % 101 = 0").selectExpr(
        "* except (donation_date)", date_expr
    )
    return corrections_df.withColumn(
        "sheet_row", corrections_df.sheet_row - row_offset
    ).select(*register.columns)
