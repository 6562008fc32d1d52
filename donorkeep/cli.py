"""Command-line interface: ``python -m donorkeep <job> ...``. Paths may be on any file system that Spark supports."""

import argparse
import inspect
from collections.abc import Callable, Sequence
from datetime import date
from fractions import Fraction

from pyspark.sql import SparkSession

from donorkeep.jobs import (
    backtest,
    camp_outreach,
    campaign,
    clusters,
    donor_split_run,
    drift_watch,
    full_run,
    live,
    portfolio,
    recalibration,
    review,
    workbook_import,
)
from donorkeep.models.classifiers import (
    DONOR_SPLIT_MODELS,
    LEADERBOARD_MODELS,
    RANDOM_FOREST,
    with_tree_count,
)
from donorkeep.plans import catalogue
from donorkeep.session import start_session
from donorkeep.settings import DEFAULT_SETTINGS, AgeGroups, LabelWindows, RunSettings
from donorkeep.sources.files import write_csv
from donorkeep.sources.tables import read_table


def _add_settings_arguments(parser: argparse.ArgumentParser) -> None:
    add = parser.add_argument
    windows = DEFAULT_SETTINGS.windows
    age_groups = DEFAULT_SETTINGS.age_groups
    add(
        "--retention-days",
        type=int,
        default=windows.retention_days,
        help="window of the return label",
    )
    add(
        "--churn-days",
        type=int,
        default=windows.churn_days,
        help="window of the churn label",
    )
    add(
        "--seed",
        type=int,
        default=DEFAULT_SETTINGS.seed,
        help="seed of splits, models and explanations",
    )
    add(
        "--test-share",
        type=Fraction,
        default=DEFAULT_SETTINGS.test_share,
        help="such as 0.25 or 1/3",
    )
    add(
        "--age-edges",
        type=float,
        nargs="+",
        default=age_groups.edges,
        help="rising edges of the age groups",
    )
    add(
        "--age-names",
        nargs="+",
        default=age_groups.names,
        help="one name for each age group",
    )
    add(
        "--reference-date",
        type=date.fromisoformat,
        help="day as of which donors are segmented; by default the last",
    )


def _settings(
    retention_days: int,
    churn_days: int,
    age_edges: Sequence[float],
    age_names: Sequence[str],
    **kwargs,
) -> RunSettings:
    age_groups = AgeGroups(tuple(age_edges), tuple(age_names))
    return RunSettings(
        LabelWindows(retention_days, churn_days), age_groups=age_groups, **kwargs
    )


def _import_workbook(spark: SparkSession, export_dir: str, input_dir: str) -> None:
    """Import workbook sheets exported as CSV into an input directory."""
    print("Imported", ", ".join(workbook_import.run(spark, export_dir, input_dir)))


def _run_pipeline(
    spark: SparkSession, input_dir: str, output_dir: str, trees: int | None, **chosen
) -> None:
    """Train and explain models from the raw sheets and build an outreach plan. Reruns skip completed fits."""
    full_run.run(
        spark,
        input_dir,
        output_dir,
        with_tree_count(LEADERBOARD_MODELS, trees),
        _settings(**chosen),
    )


def _run_training(
    spark: SparkSession, input_dir: str, output_dir: str, trees: int | None, **chosen
) -> None:
    """Run only the training phase of 'run', stopping once the models and leaderboards are saved."""
    full_run.train(
        spark,
        input_dir,
        output_dir,
        with_tree_count(LEADERBOARD_MODELS, trees),
        _settings(**chosen),
    )


def _resume_run(spark: SparkSession, run_dir: str) -> None:
    """Resume a stopped run from its directory without fitting any models."""
    full_run.finish(spark, run_dir)


def _run_donor_split(
    spark: SparkSession, input_dir: str, output_dir: str, trees: int | None, **chosen
) -> None:
    """Train on compact features, evaluate on held-out donors and list the ten most at risk."""
    donor_split_run.run(
        spark,
        input_dir,
        output_dir,
        with_tree_count(DONOR_SPLIT_MODELS, trees),
        _settings(**chosen),
    )


def _run_backtest(
    spark: SparkSession, input_dir: str, output_dir: str, trees: int | None
) -> None:
    """Retrain the retention model at each year end and evaluate it on the following year."""
    backtest.run(spark, input_dir, output_dir, *with_tree_count([RANDOM_FOREST], trees))


def _run_portfolio(spark: SparkSession, input_dir: str, output_dir: str) -> None:
    """Segment donors from the raw register, join the score feed and assign one action per donor."""
    portfolio.run(spark, input_dir, output_dir)


def _run_review(spark: SparkSession, input_dir: str, output_dir: str) -> None:
    """Recompute the key metrics and report them alongside the saved leaderboards."""
    review.run(spark, input_dir, output_dir).orderBy("item", "measure").show(
        100, truncate=False
    )


def _run_campaign(spark: SparkSession, input_dir: str, output_dir: str) -> None:
    """Score active donors with the saved forest and export the weekly campaign list."""
    campaign.run(spark, input_dir, output_dir)


def _run_recalibration(spark: SparkSession, input_dir: str, output_dir: str) -> None:
    """Calibrate the score feed against observed donor returns and adjust the tier thresholds."""
    write_csv(
        recalibration.run(spark, input_dir, output_dir),
        f"{output_dir}/calibrated_tiers",
    )


def _run_clustering(
    spark: SparkSession, input_dir: str, output_dir: str, k: int
) -> None:
    """Fit k-means, assign every donor to a cluster and profile each cluster."""
    write_csv(
        clusters.run(spark, input_dir, output_dir, k), f"{output_dir}/donor_clusters"
    )


def _run_drift_monitoring(spark: SparkSession, input_dir: str, output_dir: str) -> None:
    """Measure monthly feature and score drift against the labelled baseline."""
    drift_watch.run(spark, input_dir, output_dir)


def _run_camp_reports(spark: SparkSession, input_dir: str, output_dir: str) -> None:
    """Export a ranked notification list and report donor retention for each camp."""
    camp_outreach.run(spark, input_dir, output_dir)


def _run_merge(spark: SparkSession, input_dir: str, store_dir: str) -> None:
    """Merge the input directory's donor master and register entries into the stored observation table."""
    live.observation_store(spark, input_dir, store_dir).merge(
        read_table(spark, input_dir, "donation_register")
    )


def _stream_register(
    spark: SparkSession,
    input_dir: str,
    inbox_dir: str,
    store_dir: str,
    every: str | None,
) -> None:
    """Stream register files from an inbox to update donations, totals, labels and intake metrics."""
    live.follow_register(
        spark, input_dir, inbox_dir, store_dir, every
    ).awaitTermination()


def _stream_scores(
    spark: SparkSession, inbox_dir: str, store_dir: str, every: str | None
) -> None:
    """Stream score files from an inbox to update donor risk tiers."""
    live.follow_scores(spark, inbox_dir, store_dir, every).awaitTermination()


def _run_query(
    spark: SparkSession, name: str, input_dir: str, csv: str | None, as_of: date | None
) -> None:
    """Run a predefined query and show its first rows, or write the full result as CSV."""
    query = catalogue.queries()[name]
    if as_of and "as_of" not in inspect.signature(query).parameters:
        raise SystemExit(f"{name} takes no reference date")
    result = query(spark, input_dir, as_of=as_of) if as_of else query(spark, input_dir)
    if csv:
        write_csv(result, csv)
    else:
        result.show(truncate=60)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="donorkeep", description="Donor retention and churn analytics on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="job")

    def add_command(
        name: str, job: Callable, *dir_args: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        subparser.set_defaults(job=job)
        for dir_arg in dir_args:
            subparser.add_argument(dir_arg)
        return subparser

    add_command("import", _import_workbook, "export_dir", "input_dir")
    for name, job in {
        "run": _run_pipeline,
        "train": _run_training,
        "donor-split": _run_donor_split,
        "backtest": _run_backtest,
    }.items():
        training_parser = add_command(name, job, "input_dir", "output_dir")
        training_parser.add_argument(
            "--trees",
            type=int,
            help="trees per ensemble, instead of each model's full size",
        )
        if job is not _run_backtest:
            _add_settings_arguments(training_parser)
    add_command("resume", _resume_run, "run_dir")
    add_command("portfolio", _run_portfolio, "input_dir", "output_dir")
    add_command("review", _run_review, "input_dir", "output_dir")
    add_command("campaign", _run_campaign, "input_dir", "output_dir")
    add_command("recalibrate", _run_recalibration, "input_dir", "output_dir")
    cluster_parser = add_command("cluster", _run_clustering, "input_dir", "output_dir")
    cluster_parser.add_argument(
        "--clusters",
        dest="k",
        type=int,
        default=clusters.DEFAULT_NUM_CLUSTERS,
        help="number of groups",
    )
    add_command("drift", _run_drift_monitoring, "input_dir", "output_dir")
    add_command("camps", _run_camp_reports, "input_dir", "output_dir")
    add_command("merge", _run_merge, "input_dir", "store_dir")
    for stream_parser in (
        add_command(
            "follow-register", _stream_register, "input_dir", "inbox_dir", "store_dir"
        ),
        add_command("follow-scores", _stream_scores, "inbox_dir", "store_dir"),
    ):
        stream_parser.add_argument(
            "--every",
            help="such as '5 minutes'; without it, stop once the inbox is drained",
        )
    query_parser = add_command("query", _run_query)
    query_parser.add_argument(
        "name",
        choices=sorted(catalogue.queries()),
        metavar="name",
        help="one of: %(choices)s",
    )
    query_parser.add_argument("input_dir")
    query_parser.add_argument("--csv", help="folder to write the result to")
    query_parser.add_argument(
        "--as-of",
        type=date.fromisoformat,
        help="reference date, for the queries on segments",
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    options = vars(build_parser().parse_args(argv))
    options.pop("job")(start_session(), **options)
