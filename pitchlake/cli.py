"""Football event analytics on Spark. Every location may be a path or a URI that Spark can reach."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from pitchlake.catalog import queries
from pitchlake.functions.columns import MissingColumnsError
from pitchlake.ingest.json_folder import TrialScope
from pitchlake.ingest.raw_zone import RawZone
from pitchlake.models import Models
from pitchlake.plans.gold_build import build_gold
from pitchlake.plans.marts_build import TEST_RESULTS, build_marts
from pitchlake.plans.refresh import RefreshRun
from pitchlake.plans.star_build import (
    build_from_archive,
    build_from_json,
    read_star_table,
    table_report,
)
from pitchlake.plans.styles_build import STYLES_TABLE, publish_styles
from pitchlake.plans.warehouse import SOURCE_TABLES, RebuiltSourceError, Warehouse
from pitchlake.quality.release import compare_builds
from pitchlake.scouting.report import scouting_report
from pitchlake.scouting.similar_teams import similar_teams
from pitchlake.scouting.twins import (
    NoProfilesError,
    UnknownProfileError,
    similar_managers,
)
from pitchlake.session import build_session
from pitchlake.sources.tables import read_archive
from pitchlake.styles.reports import cluster_summary

log = logging.getLogger(__name__)

Options = argparse.Namespace

PATH_OPTION_HELP = {
    "data": "folder of the archive tables",
    "raw": "folder of the provider's JSON files",
    "zone": "folder of the raw zone",
    "star": "folder of the star schema's Parquet tables",
    "warehouse": "folder of the warehouse",
    "candidate": "folder of the warehouse with the new marts",
    "gold": "folder for the reporting tables",
    "lake": "folder for the raw zone, the run history and each run's tables",
}


def _query(spark: SparkSession, options: Options) -> DataFrame:
    """Run a built-in query on the archive."""
    query = queries()[options.name]
    if options.out is None:
        return query(spark, options.data)
    if "out_dir" not in inspect.signature(query).parameters:
        raise SystemExit(
            f"pitchlake: {options.name} takes no --out; use --save to keep its result"
        )
    return query(spark, options.data, out_dir=options.out)


def _sync(spark: SparkSession, options: Options) -> DataFrame:
    """Copy the valid new or changed deliveries to <zone>/files and quarantine the malformed ones."""
    zone = RawZone(spark, options.zone)
    log.info(
        "copied %d files",
        zone.sync_valid(read_archive(spark, options.data, "landing_files")),
    )
    return zone.manifest().select("file_path", "delivery_id", "checksum")


def _star(spark: SparkSession, options: Options) -> DataFrame:
    """Build the star schema from the archive."""
    return table_report(build_from_archive(spark, options.data, options.star))


def _star_from_json(spark: SparkSession, options: Options) -> DataFrame:
    """Build the star schema from a folder of JSON files."""
    trial = None if options.match_id is None else TrialScope(options.match_id)
    return table_report(build_from_json(spark, options.raw, options.star, trial=trial))


def _load(spark: SparkSession, options: Options) -> DataFrame:
    """Load the star schema's files into the warehouse, skipping files already loaded."""
    warehouse = Warehouse(spark, options.warehouse, options.database)
    log.info("rows added: %s", warehouse.load(options.star))
    return table_report({name: warehouse.table(name) for name in SOURCE_TABLES})


def _marts(spark: SparkSession, options: Options) -> DataFrame:
    """Build the marts from the warehouse's source tables and run the data tests."""
    warehouse = Warehouse(spark, options.warehouse, options.database)
    return build_marts(partial(read_star_table, spark, options.warehouse), warehouse)[
        TEST_RESULTS
    ]


def _styles(spark: SparkSession, options: Options) -> DataFrame:
    """Fit playing-style clusters on the warehouse's marts and publish them."""
    models = Models(partial(read_star_table, spark, options.star))
    models.team_match_stats = spark.read.parquet(
        f"{options.warehouse}/team_match_stats"
    )
    models.passing_network = spark.read.parquet(f"{options.warehouse}/passing_network")
    return cluster_summary(
        publish_styles(
            models, Warehouse(spark, options.warehouse, options.database)
        ).table
    )


def _similar_managers(spark: SparkSession, options: Options) -> DataFrame:
    """Find the five most tactically similar managers for a given manager and season."""
    styles = spark.read.parquet(f"{options.warehouse}/{STYLES_TABLE}")
    return similar_managers(
        styles, options.manager, options.season, options.team_id
    ).orderBy("rank")


def _scouting_report(spark: SparkSession, options: Options) -> DataFrame:
    """Compare a manager's season with its nearest neighbours: show the header, feature comparison or matrix."""
    styles = spark.read.parquet(f"{options.warehouse}/{STYLES_TABLE}")
    return getattr(
        scouting_report(styles, options.manager, options.season, options.team_id),
        options.part,
    )


def _gold(spark: SparkSession, options: Options) -> DataFrame:
    """Publish the gold tables for the dashboards and the scouting app from the warehouse's marts."""
    marts = Warehouse(spark, options.warehouse, options.database)
    gold = Warehouse(spark, options.gold, f"{options.database}_gold")
    return table_report(
        build_gold(partial(read_star_table, spark, options.star), marts.stored, gold)
    )


def _release_diff(spark: SparkSession, options: Options) -> DataFrame:
    """List the keys whose rows differ between the marts of two warehouses, and store them with the candidate."""
    old, new = (
        Warehouse(spark, path, options.database)
        for path in (options.warehouse, options.candidate)
    )
    return compare_builds(old.stored, new.stored, options.candidate)


def _similar_teams(spark: SparkSession, options: Options) -> DataFrame:
    """Find the ten team-seasons of the same style that are closest in possession."""
    styles = spark.read.parquet(f"{options.warehouse}/{STYLES_TABLE}")
    return similar_teams(styles, options.target).orderBy(
        "target_team_id", "target_season", "rank"
    )


def _refresh(spark: SparkSession, options: Options) -> DataFrame:
    """Sync, transform, load and model in one restartable run."""
    refresh = RefreshRun(
        spark, options.data, options.lake, options.run_id, options.database
    )
    refresh.run()
    return refresh.history().orderBy("recorded_at", ascending=False)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="pitchlake", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str,
        handler: Callable[[SparkSession, Options], DataFrame],
        *path_options: str,
    ):
        sub = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        sub.set_defaults(run=handler)
        for path_option in path_options:
            sub.add_argument(
                f"--{path_option}", required=True, help=PATH_OPTION_HELP[path_option]
            )
        sub.add_argument(
            "--cores",
            type=int,
            help="run on this many local cores instead of the submitted cluster",
        )
        sub.add_argument(
            "--database",
            default="pitchlake",
            help="catalog database of the warehouse's tables",
        )
        sub.add_argument(
            "--save",
            help="write the whole result to this new Parquet folder instead of printing",
        )
        sub.add_argument(
            "--rows", type=int, default=20, help="how many rows of the result to print"
        )
        return sub

    query = add_command("query", _query, "data")
    query.add_argument(
        "name", choices=queries(), metavar="name", help="one of the queries below"
    )
    query.add_argument(
        "--out",
        help="folder in which a stream or incremental job keeps its tables between runs",
    )
    query.formatter_class = argparse.RawDescriptionHelpFormatter
    query.epilog = "queries:\n" + "\n".join(
        f"  {name:28}{function.__doc__}" for name, function in queries().items()
    )
    add_command("sync", _sync, "data", "zone")
    add_command("star", _star, "data", "star")
    from_json = add_command("star-from-json", _star_from_json, "raw", "star")
    from_json.add_argument(
        "--match-id", type=int, help="make a trial run on this match's files only"
    )
    add_command("load", _load, "star", "warehouse")
    add_command("marts", _marts, "warehouse")
    add_command("styles", _styles, "star", "warehouse")
    add_command("gold", _gold, "star", "warehouse", "gold")
    add_command("release-diff", _release_diff, "warehouse", "candidate")
    report = add_command("scouting-report", _scouting_report, "warehouse")
    report.add_argument(
        "--part", choices=["header", "comparison", "matrix"], default="comparison"
    )
    for search in (
        report,
        add_command("similar-managers", _similar_managers, "warehouse"),
    ):
        search.add_argument(
            "--manager", help="exact name; by default the first of the directory"
        )
        search.add_argument(
            "--season", help="like 2021/2022; by default the manager's latest"
        )
        search.add_argument(
            "--team-id",
            type=int,
            help="needed only if the manager had two teams that season",
        )
    teams = add_command("similar-teams", _similar_teams, "warehouse")
    teams.add_argument(
        "--target", help="like 'Team (2021/2022)'; by default every team-season"
    )
    refresh = add_command("refresh", _refresh, "data", "lake")
    refresh.add_argument(
        "--run-id",
        required=True,
        help="like 2024-12; an unfinished run of this id is continued",
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command and print or save its result."""
    parser = _build_parser()
    options = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("pitchlake").setLevel(logging.INFO)
    try:
        result = options.run(build_session(options.cores), options)
    except (
        MissingColumnsError,
        NoProfilesError,
        RebuiltSourceError,
        UnknownProfileError,
    ) as error:
        parser.exit(1, f"pitchlake: {error}\n")
    if options.save:
        result.write.parquet(options.save)
    else:
        result.show(options.rows, truncate=40)
