"""Command-line interface. Run with ``python -m balcao COMMAND ...`` or through ``spark-submit``."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from dataclasses import fields
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from balcao import schema
from balcao.jobs import (
    application,
    beach,
    csv_ingest,
    dashboard,
    etl,
    monthly_table,
    revision_merge,
)
from balcao.jobs.dashboard_input import SOURCE_FORMATS, DashboardSales
from balcao.jobs.incremental import IncrementalLoader
from balcao.operators.filters import ALL_SALES, Selection
from balcao.plans.catalog import get_named_queries
from balcao.reports import selections, takings
from balcao.rules import Rates
from balcao.session import build_session
from balcao.sources.csv_files import COMPRESSIONS
from balcao.sources.folders import Folder, resolve_output_folder
from balcao.sources.locating import current_folders, superseded_folders
from balcao.sources.tables import read_parquet, replace_table
from balcao.streaming import sales
from balcao.streaming.base import TriggerConfig, PricingStream
from balcao.streaming.beach import BeachRequestStream
from balcao.streaming.csv_ingest import (
    CsvFileStream,
    CsvIngestStream,
    DatedDeliveryStream,
)
from balcao.streaming.revisions import RevisionStream

STREAMS = {
    "sales-etl": sales.SalesEtlStream,
    "monthly-revenue": sales.MonthlyRevenueStream,
    "store-scorecard": sales.StoreScorecardStream,
    "top-products": sales.TopProductsStream,
    "duplicates": sales.DuplicateMonitorStream,
    "daily-close": sales.DailyCloseStream,
    "revisions": RevisionStream,
    "csv-records": CsvIngestStream,
    "csv-files": CsvFileStream,
    "dated-deliveries": DatedDeliveryStream,
}


def _write_if_requested(df: DataFrame, output: str | None, source: str) -> DataFrame:
    return (
        replace_table(df, resolve_output_folder(df.sparkSession, output, source))
        if output
        else df
    )


def _run_query(
    spark: SparkSession, name: str, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run a named query on a folder of tables; ``--output`` writes the full result as Parquet."""
    return _write_if_requested(
        get_named_queries()[name](spark, data_dir), output, data_dir
    )


def _show_sales_detail(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    selection: Selection = ALL_SALES,
    **reading,
) -> DataFrame:
    """Show the filtered sales with formatted dates and amounts; ``--output`` writes the full result."""
    filtered_df = DashboardSales(spark, source, **reading).select(selection)
    return _write_if_requested(selections.detail_report(filtered_df), output, source)


def _show_metrics(
    spark: SparkSession, source: str, selection: Selection = ALL_SALES, **reading
) -> DataFrame:
    """Show the row count, revenue, profit and average ticket of the filtered sales."""
    snapshot = DashboardSales(spark, source, **reading)
    return selections.selection_metrics(
        snapshot.select(selection), out_of=snapshot.select()
    )


def _show_filtered_summary(
    spark: SparkSession, source: str, selection: Selection = ALL_SALES, **reading
) -> DataFrame:
    """Show revenue, cost and profit of a region or category: in total, per month and per category."""
    filtered_df = DashboardSales(spark, source, **reading).select(selection)
    return selections.one_filter_dashboard(filtered_df).orderBy(F.desc("panel"), "item")


def _show_store_share(
    spark: SparkSession,
    source: str,
    store: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Show each store's share of monthly revenue; ``--output`` writes the full result."""
    return _write_if_requested(
        takings.store_share_report(
            read_parquet(spark, source, schema.STORE_MONTHS), store
        ),
        output,
        source,
    )


def _show_store_revenue(
    spark: SparkSession,
    source: str,
    store: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Show a store's monthly revenue; ``--output`` writes the full result."""
    return _write_if_requested(
        takings.store_month_rows(
            read_parquet(spark, source, schema.STORE_MONTHS), store
        ),
        output,
        source,
    )


def _publish_monthly(
    spark: SparkSession, source: str, output: str, month: str | None = None, **pricing
) -> DataFrame:
    """Write the curated sales partitioned by month, or rebuild only ``--month``, and show the control totals."""
    if month:
        monthly_table.rebuild_month(spark, source, output, month, **pricing)
    else:
        monthly_table.publish_monthly_table(spark, source, output, **pricing)
    return monthly_table.compute_control_totals(
        monthly_table.read_monthly_table(spark, output)
    ).orderBy("sale_month")


def _load(
    spark: SparkSession, source: str, output: str, until: datetime, **pricing
) -> DataFrame:
    """Load the sales received since the last load and before ``until``, and show monthly revenue."""
    loader = IncrementalLoader(spark, source, output, **pricing)
    loader.load_until(until)
    return loader.monthly_revenue().orderBy("month_end")


def _print_output_paths(
    spark: SparkSession, output: str, superseded: bool = False
) -> None:
    """Print the paths of an output's current data; with ``--superseded``, the paths that are no longer needed."""
    for folder in (superseded_folders if superseded else current_folders)(
        Folder(spark, output)
    ):
        print(folder.path)


def _evaluate_beach_classifier(
    spark: SparkSession, observations: str, **parameters
) -> DataFrame:
    """Split the observations, fit the classifier and show its hold-out accuracy."""
    return beach.train_and_evaluate(
        read_parquet(spark, observations, schema.BEACH_OBSERVATIONS), **parameters
    )


def _run_stream(
    spark: SparkSession,
    stream: str,
    source: str,
    output: str,
    pace: TriggerConfig = TriggerConfig(),
    **options,
) -> None:
    """Run a streaming job over the available files, or indefinitely if ``--interval`` is given."""
    if "rates" in options and not issubclass(STREAMS[stream], PricingStream):
        raise ValueError(f"the {stream} stream uses no rates")
    STREAMS[stream](spark, source, output, pace, **options).run()


def _run_beach_stream(
    spark: SparkSession,
    requests: str,
    output: str,
    pace: TriggerConfig = TriggerConfig(),
    **options,
) -> None:
    """Classify requests as they arrive."""
    BeachRequestStream(spark, requests, output, pace, **options).run()


_CURATION_OPTIONS = "--rates --date-format"
_READ_OPTIONS = f"--source-format {_CURATION_OPTIONS}"
_EXPORT_OPTIONS = "--in-row-order --compression"
_SELECTION_OPTIONS = "--category --store --region --start --end"
_PAGE_FILTER_OPTIONS = f"{_SELECTION_OPTIONS} --summary-start --summary-category"
_TRIGGER_OPTIONS = "--interval --files-per-batch"

# Handler parameters that are dataclasses built from several CLI arguments.
_ARGUMENT_GROUPS = {"selection": Selection, "pace": TriggerConfig}

# Maps each command to its handler and CLI arguments. Argument names match the handler's parameter names.
COMMANDS: dict[str, tuple[Callable[..., DataFrame | None], str]] = {
    "query": (_run_query, "name data_dir --output"),
    "locate": (_print_output_paths, "output --superseded"),
    "etl": (etl.run_sales_etl, f"source output {_READ_OPTIONS} {_EXPORT_OPTIONS}"),
    "strict-load": (etl.run_strict_load, f"source output day {_CURATION_OPTIONS}"),
    "land-csv": (csv_ingest.land_csv_files, "source output"),
    "land-csv-table": (csv_ingest.land_csv_contents, "source output"),
    "check-csv": (csv_ingest.run_csv_quarantine, "source output"),
    "ingest-csv": (csv_ingest.run_csv_ingest, "source output"),
    "etl-from-csv": (csv_ingest.run_csv_etl, f"source output {_CURATION_OPTIONS}"),
    "application": (
        application.run_sales_application,
        f"deliveries output {_PAGE_FILTER_OPTIONS} {_READ_OPTIONS}",
    ),
    "dashboard": (
        dashboard.publish_dashboard,
        f"source output {_PAGE_FILTER_OPTIONS} {_READ_OPTIONS}",
    ),
    "overview": (
        dashboard.refresh_overview,
        f"source output --start --category {_READ_OPTIONS}",
    ),
    "data-page": (
        dashboard.publish_data_page,
        f"source output {_SELECTION_OPTIONS} {_READ_OPTIONS}",
    ),
    "cube": (dashboard.refresh_filter_cube, f"source output {_READ_OPTIONS}"),
    "export": (
        etl.run_selection_export,
        f"source output {_SELECTION_OPTIONS} {_READ_OPTIONS} {_EXPORT_OPTIONS}",
    ),
    "detail": (
        _show_sales_detail,
        f"source --output {_SELECTION_OPTIONS} {_READ_OPTIONS}",
    ),
    "metrics": (_show_metrics, f"source {_SELECTION_OPTIONS} {_READ_OPTIONS}"),
    "one-filter": (
        _show_filtered_summary,
        f"source --region --category {_READ_OPTIONS}",
    ),
    "store-share": (_show_store_share, "source --store --output"),
    "store-rows": (_show_store_revenue, "source --store --output"),
    "publish-monthly": (_publish_monthly, f"source output --month {_CURATION_OPTIONS}"),
    "load": (_load, f"source output until {_CURATION_OPTIONS}"),
    "merge-revisions": (
        revision_merge.run_revision_merge,
        f"sales revisions output {_CURATION_OPTIONS}",
    ),
    "stream": (
        _run_stream,
        f"stream source output {_TRIGGER_OPTIONS} {_CURATION_OPTIONS}",
    ),
    "beach-evaluate": (
        _evaluate_beach_classifier,
        "observations --k --test-size --seed",
    ),
    "beach-classify": (
        beach.run_request_classification,
        "observations requests output --k",
    ),
    "beach-prototypes": (beach.run_prototype_fit, "observations output --count"),
    "beach-stream": (
        _run_beach_stream,
        f"observations requests output {_TRIGGER_OPTIONS} --k",
    ),
}

# argparse settings for the arguments that are not free-form strings.
_ARGUMENT_SPECS = {
    "name": {
        "choices": list(get_named_queries()),
        "metavar": "name",
        "help": "see the list command",
    },
    "stream": {"choices": list(STREAMS)},
    "--source-format": {"choices": SOURCE_FORMATS},
    "--compression": {"choices": COMPRESSIONS},
    "--rates": {"type": Rates.from_file, "metavar": "JSON_FILE"},
    "until": {"type": datetime.fromisoformat},
    "--test-size": {"type": float},
    **dict.fromkeys(["--superseded", "--in-row-order"], {"action": "store_true"}),
    **dict.fromkeys(
        ["day", "--start", "--end", "--summary-start"], {"type": date.fromisoformat}
    ),
    **dict.fromkeys(["--k", "--seed", "--count", "--files-per-batch"], {"type": int}),
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command and print the first rows of its result."""
    arguments = vars(_build_parser().parse_args(argv))
    command, cores, max_rows = (
        arguments.pop(name) for name in ("command", "local_cores", "rows")
    )
    if command == "list":
        for name, query in get_named_queries().items():
            print(f"{name:32}{_get_docstring_summary(query)}")
        return
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("balcao").setLevel(logging.INFO)
    handler, _ = COMMANDS[command]
    result_df = handler(
        build_session(f"balcao {command}", cores),
        **build_command_kwargs(handler, arguments),
    )
    if result_df is not None and max_rows:
        result_df.show(max_rows, truncate=40)


def build_command_kwargs(handler: Callable, arguments: dict) -> dict:
    """Build the handler's keyword arguments, grouping options into the ``Selection`` or ``TriggerConfig`` it accepts."""
    kwargs = dict(arguments)
    for name in _ARGUMENT_GROUPS.keys() & inspect.signature(handler).parameters:
        group_kwargs = {
            field.name: kwargs.pop(field.name)
            for field in fields(_ARGUMENT_GROUPS[name])
            if field.name in kwargs
        }
        kwargs[name] = _ARGUMENT_GROUPS[name](**group_kwargs)
    return kwargs


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="balcao", description="Retail sales analytics on Apache Spark."
    )
    parser.add_argument(
        "--local-cores", type=int, help="run on this many cores of this machine"
    )
    parser.add_argument(
        "--rows", type=int, default=20, help="result rows to print (default 20)"
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    subparsers.add_parser("list", help="List the named queries.")
    for name, (handler, arguments) in COMMANDS.items():
        subparser = subparsers.add_parser(
            name,
            help=_get_docstring_summary(handler),
            description=inspect.getdoc(handler),
            argument_default=argparse.SUPPRESS,
        )
        for argument in arguments.split():
            subparser.add_argument(argument, **_ARGUMENT_SPECS.get(argument, {}))
    return parser


def _get_docstring_summary(function: Callable) -> str:
    return inspect.getdoc(function).splitlines()[0].replace("``", "")
