"""Run the flight-delay jobs from a terminal."""

import argparse
import sys
from collections.abc import Callable, Sequence
from dataclasses import fields, replace

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from offblock.errors import OffblockError
from offblock.operators import file_checks
from offblock.operators.grids import Grid
from offblock.plans.baseline import run_baseline
from offblock.plans.comparison import ALL_GRIDS, run_comparison
from offblock.plans.exploration import CHARTS, run_exploration
from offblock.plans.history import FlightHistory
from offblock.plans.loading import LoadedFlights
from offblock.plans.scoring import DelayScorer
from offblock.plans.stored_means import DelayMeansTable
from offblock.queries.catalog import TOPICS, discover_queries
from offblock.session import build_session
from offblock.settings import DEFAULTS, Settings
from offblock.sources import flight_file
from offblock.sources.tables import SCHEMAS
from offblock.streaming.destination import Destination

_MODEL_FAMILIES = ("logistic", "forest", "boosted")
_MAX_DISPLAY_ROWS = 100

Command = Callable[[SparkSession, argparse.Namespace], None]


def check(spark: SparkSession, args: argparse.Namespace) -> None:
    """Show a file's first lines, its faults and the quality of each field."""
    print(*flight_file.read_first_lines(spark, args.csv), sep="\n")
    records = flight_file.read_records(spark, args.csv, args.strict)
    _write_or_show(args, "summary", file_checks.file_summary(records))
    _write_or_show(
        args,
        "fields",
        file_checks.field_quality(flight_file.read_fields(spark, args.csv)),
    )
    _write_or_show(
        args, "rejected_lines", file_checks.rejected_lines(records).orderBy("line_no")
    )


def explore(spark: SparkSession, args: argparse.Namespace) -> None:
    """Report mean delays by route, origin, airline, hour and month."""
    bars = run_exploration(spark, args.csv, args.strict)
    for chart in CHARTS:
        _write_or_show(
            args,
            chart,
            bars.filter(col("chart") == chart).orderBy("position").drop("chart"),
        )


def baseline(spark: SparkSession, args: argparse.Namespace) -> None:
    """Train one logistic regression on a sample and show how well it predicts."""
    run = run_baseline(spark, args.csv, _settings_from_args(args), args.strict)
    _write_or_show(args, "sample_sizes", run.sample_sizes())
    _write_or_show(args, "predictions", run.predictions(), on_screen=run.preview())
    _write_or_show(args, "report", run.report())
    _write_or_show(args, "confusion_matrix", run.confusion_matrix())


def compare(spark: SparkSession, args: argparse.Namespace) -> None:
    """Compare logistic regressions, random forests and boosted trees."""
    grids = [
        _apply_grid_overrides(grid, args)
        for grid in ALL_GRIDS
        if grid.family in args.families
    ]
    comparison = run_comparison(
        spark, args.csv, grids, _settings_from_args(args), args.strict
    )
    for family in args.families:
        _write_or_show(args, family, comparison.leaderboard(family))


def train(spark: SparkSession, args: argparse.Namespace) -> None:
    """Train a model on a whole file and store it for scoring."""
    records = flight_file.read_records(spark, args.csv, args.strict)
    DelayScorer.train(records, _settings_from_args(args)).save(args.model)
    print(f"Stored a new model version at {args.model}")


def score(spark: SparkSession, args: argparse.Namespace) -> None:
    """Predict the delay risk of planned flights with a stored model."""
    planned = spark.read.schema(SCHEMAS["planned_flights"]).parquet(args.planned)
    _write_or_show(args, "scores", DelayScorer.load(spark, args.model).score(planned))


def load(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load a file into a typed table, once, and quarantine its malformed lines."""
    is_new = LoadedFlights(spark, args.table).load_file(args.csv, strict=args.strict)
    print("Loaded." if is_new else "This file has been loaded before; nothing changed.")


def refresh_means(spark: SparkSession, args: argparse.Namespace) -> None:
    """Fold a file into stored origin and route mean delays, once."""
    is_new = DelayMeansTable(spark, args.table).add_file(args.csv, strict=args.strict)
    print(
        "Refreshed."
        if is_new
        else "This file has been counted before; nothing changed."
    )


def merge_feed(spark: SparkSession, args: argparse.Namespace) -> None:
    """Upsert flight reports into a stored history."""
    feed = spark.read.schema(SCHEMAS["flight_feed"]).parquet(args.feed)
    flights = None
    if args.start_from:
        flights = spark.read.schema(SCHEMAS["flights"]).parquet(args.start_from)
    FlightHistory(spark, args.table).merge_feed(feed, flights)
    print("Merged.")


def query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a ready-made query on a folder of flight tables."""
    _write_or_show(
        args, args.name, discover_queries(*TOPICS)[args.name](spark, args.data_dir)
    )


def stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Start or resume a streaming job on the files that arrive in a folder of flight tables."""
    destination = Destination.under(args.table, args.interval)
    _write_or_show(
        args,
        args.name,
        discover_queries("streams")[args.name](spark, args.data_dir, destination),
    )


def build_parser() -> argparse.ArgumentParser:
    """The command line: one subcommand per job."""
    reads_csv = argparse.ArgumentParser(add_help=False)
    reads_csv.add_argument("csv", help="a flight CSV file, or a folder of them")
    reads_csv.add_argument(
        "--strict",
        action="store_true",
        help="refuse the file if any delay is unreadable",
    )
    has_results = argparse.ArgumentParser(add_help=False)
    has_results.add_argument(
        "--output", help="write whole results here as Parquet, not print"
    )
    has_table = argparse.ArgumentParser(add_help=False)
    has_table.add_argument(
        "--table", required=True, help="the folder of the stored table"
    )
    has_model = argparse.ArgumentParser(add_help=False)
    has_model.add_argument(
        "--model", required=True, help="the folder of the stored model"
    )
    tunable = argparse.ArgumentParser(add_help=False)
    for setting in fields(Settings):
        tunable.add_argument(
            f"--{setting.name.replace('_', '-')}",
            type=setting.type,
            default=getattr(DEFAULTS, setting.name),
            help=f"{setting.metadata['meaning']} (default: %(default)s)",
        )

    parser = argparse.ArgumentParser(prog="offblock", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")

    def add(
        command: Command, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        name = command.__name__.replace("_", "-")
        purpose = command.__doc__
        added = commands.add_parser(
            name, parents=parents, help=purpose, description=purpose
        )
        added.set_defaults(command=command)
        return added

    add(check, reads_csv, has_results)
    add(explore, reads_csv, has_results)
    add(baseline, reads_csv, tunable, has_results)
    _add_grid_arguments(add(compare, reads_csv, tunable, has_results))
    add(train, reads_csv, tunable, has_model)
    add(score, has_model, has_results).add_argument(
        "planned", help="planned flights, as Parquet"
    )
    add(load, reads_csv, has_table)
    add(refresh_means, reads_csv, has_table)
    merging = add(merge_feed, has_table)
    merging.add_argument("feed", help="flight reports, as Parquet")
    merging.add_argument(
        "--start-from", help="flights, as Parquet, with which a new table starts"
    )
    _add_query_arguments(add(query, has_results), TOPICS)
    streaming = add(stream, has_table, has_results)
    _add_query_arguments(streaming, ["streams"])
    streaming.add_argument(
        "--interval",
        help="keep running and look for files this often, such as '1 minute'",
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command; a refused input is reported in one line and gives exit status 1."""
    args = build_parser().parse_args(argv)
    try:
        args.command(build_session(), args)
    except OffblockError as error:
        return _report_error(error)
    except AnalysisException as error:
        if error.getCondition() not in ("PATH_NOT_FOUND", "PATH_ALREADY_EXISTS"):
            raise
        return _report_error(error)
    return 0


def _report_error(error: Exception) -> int:
    print(f"offblock: {error}", file=sys.stderr)
    return 1


def _add_grid_arguments(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--families",
        nargs="+",
        choices=_MODEL_FAMILIES,
        default=_MODEL_FAMILIES,
        help="default: all",
    )
    for grid in ALL_GRIDS:
        for name, values in grid.settings.items():
            parser.add_argument(
                f"--{grid.family}-{name.replace('_', '-')}",
                nargs="+",
                type=type(values[0]),
                default=values,
                metavar="VALUE",
                help=f"values to try (default: {' '.join(map(str, values))})",
            )


def _apply_grid_overrides(grid: Grid, args: argparse.Namespace) -> Grid:
    chosen = {
        name: set(getattr(args, f"{grid.family}_{name}")) for name in grid.settings
    }
    return replace(
        grid, **{name: tuple(sorted(values)) for name, values in chosen.items()}
    )


def _add_query_arguments(
    parser: argparse.ArgumentParser, topics: Sequence[str]
) -> None:
    offered = discover_queries(*topics)
    parser.add_argument(
        "name", choices=offered, metavar="name", help="one of the names below"
    )
    parser.add_argument("data_dir", help="the folder of Parquet tables")
    parser.formatter_class = argparse.RawDescriptionHelpFormatter
    parser.epilog = "\n".join(
        f"{name}\n    {job.__doc__}" for name, job in offered.items()
    )


def _settings_from_args(args: argparse.Namespace) -> Settings:
    return Settings(
        **{setting.name: getattr(args, setting.name) for setting in fields(Settings)}
    )


def _write_or_show(
    args: argparse.Namespace,
    name: str,
    table: DataFrame,
    on_screen: DataFrame | None = None,
) -> None:
    if args.output:
        path = f"{args.output}/{name}"
        table.write.parquet(path)
        print(f"Wrote {path}")
    else:
        print(f"\n{name}")
        (table if on_screen is None else on_screen).show(
            _MAX_DISPLAY_ROWS, truncate=False
        )
