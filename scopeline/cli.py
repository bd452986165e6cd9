"""Command-line interface: run ``python -m scopeline``, or ``spark-submit scopeline/__main__.py`` on a cluster."""

import argparse
import inspect
import logging
from collections.abc import Sequence

from pyspark.sql import SparkSession

from scopeline.analytics.grids import STAGES
from scopeline.catalog import QUERIES
from scopeline.errors import ContractViolation
from scopeline.operators.sizes import count_stored_rows
from scopeline.plans.batch import BatchJob, ValidationMode
from scopeline.plans.preflight import check_delivery
from scopeline.plans.publishing import read_summary
from scopeline.plans.risk_scoring import score_delivery
from scopeline.session import build_session
from scopeline.sources.delivery import Delivery
from scopeline.sources.parquet import read_tables_by_name
from scopeline.sources.versions import VersionedFolder, publish
from scopeline.sources.warehouse import Warehouse
from scopeline.tables import BATCH_TABLES, STAR_SCHEMA

_MAX_DISPLAY_LINES = 20
# Maps optional query keyword arguments to their CLI flags.
_QUERY_OPTIONS = {
    "strict": "--strict",
    "tickers": "--ticker",
    "min_score": "--min-score",
    "stages": "--stage",
}


def _get_session() -> SparkSession:
    return SparkSession.getActiveSession() or build_session()


def _build_delivery(args: argparse.Namespace) -> Delivery:
    return Delivery(
        _get_session(), args.input, dict(args.file), args.supplied_ids, args.multiline
    )


def _batch(args: argparse.Namespace) -> int:
    """Load delivered CSV files, then write the master export and the Scope 3 summary."""
    warehouse = Warehouse(_get_session(), args.warehouse, args.database)
    tables = STAR_SCHEMA if args.all_tables else BATCH_TABLES
    result = BatchJob(
        _build_delivery(args),
        warehouse,
        args.output,
        args.validation,
        args.run_id,
        tables,
    ).run()
    result.report.orderBy("step_no").show(truncate=False)
    if any(step.status == "failed" for step in result.steps):
        return 1
    summary = read_summary(_get_session(), args.output).dropna(subset="line")
    top_lines = [
        row.line for row in summary.orderBy("position").take(_MAX_DISPLAY_LINES)
    ]
    report_path = VersionedFolder(
        _get_session(), f"{args.output}/scope3_report"
    ).current_path()
    print(
        f"Highest Scope 3 shares in the latest year, {len(top_lines)} of {summary.count()} in {report_path}:"
    )
    print(*top_lines, sep="\n")
    return 0


def _preflight(args: argparse.Namespace) -> int:
    """Check delivered CSV files against stored tables without loading them."""
    delivery = Delivery(
        _get_session(), args.input, dict(args.file), multiline=args.multiline
    )
    results = check_delivery(
        delivery,
        read_tables_by_name(_get_session(), args.tables, BATCH_TABLES),
        args.output,
    )
    results.groupBy("dataset", "verdict").count().orderBy("dataset", "verdict").show()
    return 0 if results.filter("verdict IN ('refused', 'faulty')").isEmpty() else 1


def _risk_scoring(args: argparse.Namespace) -> int:
    """Write hotspots, heat maps, composites, the scope breakdown and the register from CSV files."""
    summary = score_delivery(
        _build_delivery(args),
        args.output,
        args.stages or STAGES,
        quoted_grids=args.quoted_grids,
    )
    summary.show(vertical=True)
    return 0


def _query(args: argparse.Namespace) -> int:
    """Run one query on a folder of Parquet tables and publish its result."""
    query = QUERIES[args.name]
    result_path = f"{args.output}/results/{args.name}"
    query_params = inspect.signature(query).parameters
    options = {
        name: getattr(args, name)
        for name in _QUERY_OPTIONS
        if getattr(args, name) is not None
    }
    if unsupported_flags := [
        _QUERY_OPTIONS[name] for name in options if name not in query_params
    ]:
        raise SystemExit(f"{args.name} does not take {' or '.join(unsupported_flags)}")
    if "output_dir" in query_params:
        options["output_dir"] = args.output
    result = publish(query(_get_session(), args.tables, **options), result_path)
    result.show(_MAX_DISPLAY_LINES)
    print(f"All {count_stored_rows(result)} rows are in {result_path}")
    return 0


def _list(args: argparse.Namespace) -> int:
    """List the queries."""
    for name, query in QUERIES.items():
        print(f"{name:32}{inspect.getdoc(query).splitlines()[0]}")
    return 0


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="scopeline", description="Supply-chain ESG analytics on Spark."
    )
    subparsers = parser.add_subparsers(required=True)

    def add_command(name: str, handler) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(action=handler)
        return subparser

    batch = add_command("batch", _batch)
    scoring = add_command("risk-scoring", _risk_scoring)
    query = add_command("query", _query)
    preflight = add_command("preflight", _preflight)
    add_command("list", _list)
    for command in (batch, preflight, scoring, query):
        command.add_argument(
            "--output", required=True, help="folder for what the job publishes"
        )
    for command in (batch, preflight, scoring):
        command.add_argument(
            "--input",
            required=True,
            help="folder with <table>.csv files or <table> subfolders",
        )
        command.add_argument(
            "--file",
            nargs=2,
            action="append",
            default=[],
            metavar=("TABLE", "NAME"),
            help="a differently named input",
        )
        command.add_argument(
            "--multiline",
            action="store_true",
            help="allow line breaks inside quoted fields",
        )
    for command in (batch, scoring):
        command.add_argument(
            "--supplied-ids", action="store_true", help="let files give their rows' ids"
        )
    for command in (preflight, query):
        command.add_argument(
            "--tables",
            required=True,
            help="a warehouse, or a folder with <table>.parquet inputs",
        )
    for command in (scoring, query):
        command.add_argument(
            "--stage",
            dest="stages",
            action="append",
            help="a heat-map column; may be repeated",
        )
    batch.add_argument(
        "--warehouse", required=True, help="folder of the warehouse's tables"
    )
    batch.add_argument("--database", help="the warehouse's name in Spark's catalog")
    batch.add_argument(
        "--validation",
        type=ValidationMode,
        choices=list(ValidationMode),
        default=ValidationMode.QUARANTINE,
    )
    batch.add_argument(
        "--run-id", help="give the same id again to resume an interrupted run"
    )
    batch.add_argument(
        "--all-tables",
        action="store_true",
        help="also load risks, opportunities and weights",
    )
    scoring.add_argument(
        "--quoted-grids",
        action="store_true",
        help="read risk grids as proper CSV, by header name",
    )
    query.add_argument("name", choices=QUERIES, metavar="NAME")
    query.add_argument(
        "--strict",
        action="store_true",
        default=None,
        help="fail rather than set rows aside",
    )
    query.add_argument(
        "--ticker",
        dest="tickers",
        action="append",
        help="a company to show; may be repeated",
    )
    query.add_argument(
        "--min-score", type=int, help="the least inherent score of the risks to show"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code, which is 1 if strict validation or a preflight check fails."""
    args = _parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("scopeline").setLevel(logging.INFO)
    try:
        return args.action(args)
    except ContractViolation as violation:
        logging.getLogger("scopeline").error("%s", violation)
        return 1
