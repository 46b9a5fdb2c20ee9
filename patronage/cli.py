"""Command-line interface: ``python -m patronage <command>``."""

import argparse
import inspect
import logging
import sys
from collections.abc import Sequence
from datetime import date

from patronage.jobs import dashboard
from patronage.jobs.refresh import refresh, score_stored_fact
from patronage.plans.slices import customer_slices
from patronage.queries import catalog
from patronage.session import get_session
from patronage.sources.arrivals import ClosedDateError
from patronage.sources.feeds import FEEDS, MissingColumnError, Source, locate
from patronage.sources.filters import ReportFilter, SavedFilters
from patronage.sources.tables import FORMATS, MissingTableError, store
from patronage.streaming.jobs import JOBS


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("patronage").setLevel(logging.INFO)
    try:
        args.run(args)
    except (
        MissingTableError,
        MissingColumnError,
        ClosedDateError,
        FileExistsError,
    ) as error:
        print(f"error: {error}", file=sys.stderr)
        return 1
    return 0


def _run_refresh(args: argparse.Namespace) -> None:
    """Rebuild the staging, order fact and RFM tables from the raw feeds."""
    row_counts = refresh(
        get_session(),
        _build_source(args),
        args.output,
        save_fact=args.save_fact,
        score=args.score,
        file_format=args.format,
        multi_line=args.multi_line,
    )
    for table, row_count in row_counts.items():
        print(f"{table}: {row_count} rows")


def _run_score(args: argparse.Namespace) -> None:
    """Compute customer RFM scores from a stored order fact table."""
    report = score_stored_fact(get_session(), args.input, args.output, args.format)
    print(f"read {report.orders_read} orders, wrote {report.people_written} people")


def _run_dashboard(args: argparse.Namespace) -> None:
    """Write the six dashboard panels for saved filters or an ad hoc filter."""
    panels = dashboard.refresh_panels(
        get_session(), args.tables, _build_filters(args), args.output, args.refresh_from
    )
    panels["kpis"].orderBy("filter_id").show()


def _run_export(args: argparse.Namespace) -> None:
    """Export customers and orders to CSV for saved filters or an ad hoc filter."""
    fact, rfm_df = dashboard.read_published(get_session(), args.tables)
    filters = _build_filters(args)
    dashboard.export_customers(
        customer_slices(fact, rfm_df, filters), f"{args.output}/customers"
    )
    dashboard.export_orders(fact, filters, f"{args.output}/orders")


def _run_stream(args: argparse.Namespace) -> None:
    """Run a streaming job on the Parquet files in a landing directory."""
    stream = JOBS[args.job].open(
        get_session(), args.landing, args.input or {}, args.without
    )
    stream.start(args.output, args.every).awaitTermination()


def _run_query(args: argparse.Namespace) -> None:
    """Run a query by name and show its first rows."""
    query = catalog.QUERIES[args.name]
    accepts_output_dir = "output_dir" in inspect.signature(query).parameters
    result = query(
        get_session(), args.input, *([args.output] if accepts_output_dir else [])
    )
    if args.output:
        result = store(result, f"{args.output}/results/{args.name}", args.format)
    result.show(truncate=40)


def _list_queries(args: argparse.Namespace) -> None:
    """List the available queries."""
    for module in catalog.MODULES:
        print(f"\n{_get_doc_summary(module)}")
        for name, query in catalog.discover_queries(module).items():
            print(f"  {name}: {_get_doc_summary(query)}")


def _get_doc_summary(obj: object) -> str:
    return inspect.getdoc(obj).splitlines()[0]


def _build_source(args: argparse.Namespace) -> Source:
    """Resolve each feed's path from its own option, falling back to the input directory."""
    return {
        feed.name: vars(args)[feed.name]
        or locate(get_session(), args.input or {}, feed)[0]
        for feed in FEEDS
    }


def _build_filters(args: argparse.Namespace) -> SavedFilters:
    if args.filters:
        return SavedFilters.read(get_session(), args.filters)
    report_filter = ReportFilter(
        0, args.segments, args.states, args.start, args.end, args.top
    )
    return SavedFilters.of(get_session(), report_filter)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "patronage", description="Customer analytics on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(name: str, handler) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=_get_doc_summary(handler), description=_get_doc_summary(handler)
        )
        subparser.set_defaults(run=handler)
        return subparser

    refresh_parser = add_command("refresh", _run_refresh)
    refresh_parser.add_argument("--input", help="folder with the four raw feeds")
    for feed in FEEDS:
        flag = f"--{feed.name.replace('_', '-')}"
        refresh_parser.add_argument(
            flag, metavar="PATH", help="this feed's path; overrides --input"
        )
    refresh_parser.add_argument(
        "--output", required=True, help="folder for the five tables"
    )
    refresh_parser.add_argument(
        "--save-fact", action=argparse.BooleanOptionalAction, default=True
    )
    refresh_parser.add_argument(
        "--score", action=argparse.BooleanOptionalAction, default=True
    )
    refresh_parser.add_argument(
        "--multi-line", action="store_true", help="CSV fields may span lines"
    )

    score_parser = add_command("score", _run_score)
    score_parser.add_argument("--input", required=True, help="the stored order fact")
    score_parser.add_argument(
        "--output", required=True, help="where the scored table goes"
    )

    for report_parser in (
        add_command("dashboard", _run_dashboard),
        add_command("export", _run_export),
    ):
        report_parser.add_argument(
            "--tables", required=True, help="the output folder of a refresh"
        )
        report_parser.add_argument(
            "--output", required=True, help="folder for the results"
        )
        report_parser.add_argument("--filters", help="Parquet table of saved filters")
        report_parser.add_argument("--segments", nargs="*", help="default: all")
        report_parser.add_argument(
            "--states", nargs="*", help="default: all; 'nan' is the unknown state"
        )
        report_parser.add_argument(
            "--start", type=date.fromisoformat, help="first purchase date"
        )
        report_parser.add_argument(
            "--end", type=date.fromisoformat, help="last purchase date"
        )
        report_parser.add_argument(
            "--top", type=int, help="length of the top list, 5 to 100"
        )
    subparsers.choices["dashboard"].add_argument(
        "--refresh-from",
        metavar="FOLDER",
        help="first rebuild --tables from these raw feeds",
    )

    stream_parser = add_command("stream", _run_stream)
    stream_parser.add_argument("job", choices=JOBS)
    stream_parser.add_argument(
        "--landing", required=True, help="has a folder per feed, like raw_orders"
    )
    stream_parser.add_argument(
        "--input", help="folder with the feeds that the job takes as complete"
    )
    stream_parser.add_argument(
        "--output", required=True, help="folder for its tables and checkpoint"
    )
    stream_parser.add_argument(
        "--without",
        nargs="*",
        default=[],
        metavar="COLUMN",
        help="columns that the streams lack",
    )
    stream_parser.add_argument(
        "--every", help="like '5 minutes'; default: handle what is there and end"
    )

    query_parser = add_command("query", _run_query)
    query_parser.add_argument("name", choices=catalog.QUERIES, metavar="name")
    query_parser.add_argument("--input", required=True, help="the data folder")
    query_parser.add_argument(
        "--output", help="folder for the result and any tables that the query keeps"
    )

    for writer_parser in (refresh_parser, score_parser, query_parser):
        writer_parser.add_argument(
            "--format", choices=FORMATS, default="csv", help="default: csv"
        )
    add_command("list", _list_queries)
    return parser
