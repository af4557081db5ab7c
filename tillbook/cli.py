"""Command-line interface with one subcommand per job, for scheduled or manual runs."""

import argparse
import inspect
import pkgutil
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime
from importlib import import_module
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from tillbook import plans
from tillbook.jobs import (
    backfill,
    cash_on_delivery,
    cycle,
    dashboard,
    live_dashboard,
    lockouts,
    onboarding,
    period_export,
    reconciliation,
    replay,
    restatement,
    shipping_metrics,
    sync,
    watchdog,
    webhook_loader,
)
from tillbook.session import build_session
from tillbook.sources import catalog
from tillbook.sources.warehouse import Warehouse
from tillbook.streaming import (
    daily_finance,
    dedup,
    failure_alerts,
    payment_match,
    sales_windows,
    silence_alerts,
)
from tillbook.streaming.intake import FILES_PER_BATCH, Intake

Options = argparse.Namespace
Action = Callable[[Warehouse, Options], DataFrame | None]

ENDPOINTS = {
    "storefront": webhook_loader.STOREFRONT,
    "fulfillments": webhook_loader.FULFILLMENT,
    "gateway": webhook_loader.GATEWAY,
    "all": webhook_loader.EVERYTHING,
}
STREAMING_VIEWS = {
    "daily-finance": daily_finance,
    "sales-windows": sales_windows,
    "payment-match": payment_match,
    "failure-alerts": failure_alerts,
    "silence-alerts": silence_alerts,
    "dedup": dedup,
}
INCREMENTAL_TABLES = {
    spec.name: spec
    for spec in (
        *catalog.FEED_TABLES,
        catalog.HEALTH_LOG,
        catalog.QUARANTINED_DELIVERIES,
        catalog.QUARANTINED_PULLS,
        sync.PULL_LOG,
        watchdog.ALERTS,
        shipping_metrics.METRICS,
        restatement.SALES_REPORT,
        *live_dashboard.TABLES,
        *[spec for view in STREAMING_VIEWS.values() for spec in view.TABLES],
    )
}
OVERWRITE_TABLES = (
    *reconciliation.FINDINGS.values(),
    cash_on_delivery.FINDINGS,
    lockouts.LOCKOUTS,
)


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run a command and print or save its result, if any."""
    options = build_parser().parse_args(argv)
    result = options.action(
        Warehouse(spark or build_session(), options.data, options.tables), options
    )
    if result is None:
        return
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(options.show, truncate=False)


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with all subcommands and their options."""
    parser = argparse.ArgumentParser(
        prog="tillbook", description="Finance jobs for a group of online stores."
    )
    parser.add_argument(
        "--data",
        required=True,
        help="folder with the settings, the history and the landed files",
    )
    parser.add_argument(
        "--tables", help="folder for the tables that jobs write (default: DATA/tables)"
    )
    parser.add_argument(
        "--output", help="save the command's result as Parquet in this new folder"
    )
    parser.add_argument(
        "--show",
        type=int,
        default=40,
        help="rows of the result to print if it is not saved",
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(name: str, summary: str, action: Action) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(action=action)
        return subparser

    _add_loader_commands(add_command)
    _add_table_commands(add_command)
    _add_report_commands(add_command)
    return parser


def get_named_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public query functions defined in ``tillbook.plans``, keyed by name."""
    module_names = [
        module_info.name
        for module_info in pkgutil.iter_modules(plans.__path__)
        if not module_info.ispkg
    ]
    return {
        name: function
        for module in (
            import_module(f"{plans.__name__}.{name}") for name in module_names
        )
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def instant(text: str) -> datetime:
    """Parse an ISO 8601 string into a timezone-aware datetime, assuming UTC if it has no offset."""
    parsed = datetime.fromisoformat(text)
    return parsed if parsed.tzinfo else parsed.replace(tzinfo=UTC)


def _add_loader_commands(add_command: Callable[..., argparse.ArgumentParser]) -> None:
    webhooks_parser = add_command(
        "webhooks", "load landed webhook deliveries", _load_webhooks
    )
    webhooks_parser.add_argument("endpoint", choices=ENDPOINTS)
    sync_parser = add_command(
        "sync",
        "load landed pages of bulk pulls",
        lambda w, o: sync.run(w, o.resources, _build_ingest_config(o)),
    )
    sync_parser.add_argument("resources", nargs="+", choices=sync.EVERYTHING)
    live_parser = add_command("live", "keep a live view current", _follow)
    live_parser.add_argument("view", choices=STREAMING_VIEWS)
    cycle_parser = add_command(
        "cycle",
        "load, backfill, measure and reconcile everything",
        lambda w, o: cycle.run(w, _build_ingest_config(o)),
    )
    refresh_parser = add_command(
        "refresh-dashboard",
        "load everything and keep daily figures",
        lambda w, o: live_dashboard.run(w, _build_ingest_config(o)),
    )

    for subparser in (
        webhooks_parser,
        sync_parser,
        live_parser,
        cycle_parser,
        refresh_parser,
    ):
        subparser.add_argument(
            "--input", help="folder in which files land (default: DATA)"
        )
        subparser.add_argument(
            "--checkpoints", help="folder for checkpoints (default: TABLES/checkpoints)"
        )
        subparser.add_argument(
            "--files-per-batch",
            type=int,
            default=FILES_PER_BATCH,
            help="default: %(default)s",
        )
        subparser.set_defaults(every=None)
    for subparser in (webhooks_parser, live_parser, refresh_parser):
        subparser.add_argument(
            "--every",
            type=int,
            metavar="SECONDS",
            help="keep running, and look this often",
        )


def _add_table_commands(add_command: Callable[..., argparse.ArgumentParser]) -> None:
    add_command(
        "backfill",
        "fill missing order ids from order references",
        lambda w, o: backfill.run(w),
    )
    add_command(
        "quarantine",
        "quarantine unloadable deliveries",
        lambda w, o: webhook_loader.quarantine_all(w),
    )
    add_command(
        "log-pulls",
        "log the outcome of every landed pull",
        lambda w, o: sync.log_pulls(w),
    )
    add_command("lockouts", "write and close the alerts for refused tokens", _lockouts)
    add_command(
        "superseded", "print the folders that no table needs any more", _superseded
    )

    reconcile_parser = add_command(
        "reconcile", "replace the findings of all reconciliations", _reconcile
    )
    reconcile_parser.add_argument(
        "--tolerance",
        type=int,
        default=0,
        help="difference in hundredths that still matches",
    )
    cod_parser = add_command(
        "reconcile-cod", "replace the findings on cash on delivery", _reconcile_cash
    )
    cod_parser.add_argument(
        "--days",
        type=int,
        default=cash_on_delivery.REMITTANCE_GRACE_DAYS,
        help="days that a courier may take",
    )
    replay_parser = add_command(
        "replay",
        "judge the quarantined deliveries again, and load the genuine ones",
        _replay,
    )
    replay_parser.add_argument(
        "--former-secrets",
        type=Path,
        metavar="FILE",
        help="a file with one secret per line",
    )
    metrics_parser = add_command(
        "shipping-metrics",
        "build the shipping metrics",
        lambda w, o: shipping_metrics.run(w, o.since),
    )
    metrics_parser.add_argument(
        "--since",
        type=instant,
        help="replace only the days touched by what was fetched since",
    )
    watchdog_parser = add_command(
        "watchdog",
        "judge all feeds and write alerts",
        lambda w, o: watchdog.run(w, o.as_of),
    )
    for subparser in (watchdog_parser, cod_parser):
        subparser.add_argument(
            "--as-of",
            type=instant,
            default=datetime.now(UTC),
            help="time of the check (default: now)",
        )
    onboard_parser = add_command(
        "onboard", "create and fill the tables of new stores", _onboard
    )
    onboard_parser.add_argument(
        "stores", nargs="*", help="default: the registered stores without order history"
    )
    compact_parser = add_command(
        "compact", "rewrite tables without superseded versions", _compact
    )
    compact_parser.add_argument(
        "names",
        nargs="+",
        choices=INCREMENTAL_TABLES,
        metavar="TABLE",
        help="%(choices)s",
    )


def _add_report_commands(add_command: Callable[..., argparse.ArgumentParser]) -> None:
    dashboard_parser = add_command(
        "dashboard", "show one store's daily figures", _dashboard
    )
    dashboard_parser.add_argument("--store", help="the requested store")
    dashboard_parser.add_argument(
        "--saved", help="the store to show if the requested one is not registered"
    )
    dashboard_parser.add_argument(
        "--recompute",
        action="store_true",
        help="do not use the figures kept by refresh-dashboard",
    )
    export_parser = add_command(
        "export",
        "export a period's orders",
        lambda w, o: period_export.run(w, o.first, o.last),
    )
    for subparser in (dashboard_parser, export_parser):
        subparser.add_argument(
            "--first",
            type=date.fromisoformat,
            required=True,
            help="first business date",
        )
        subparser.add_argument(
            "--last", type=date.fromisoformat, required=True, help="last business date"
        )

    publish_parser = add_command(
        "publish-sales",
        "publish the daily sales report",
        lambda w, o: restatement.publish(w, o.cut),
    )
    publish_parser.add_argument(
        "--cut",
        type=instant,
        required=True,
        help="use the events received before this time",
    )
    refresh_parser = add_command(
        "refresh-sales",
        "restate the published report",
        lambda w, o: restatement.refresh(w, o.since),
    )
    refresh_parser.add_argument(
        "--since",
        type=instant,
        required=True,
        help="the cut, or the time of the last refresh",
    )

    query_parser = add_command("query", "run a ready-made query", _query)
    query_subparsers = query_parser.add_subparsers(
        required=True, dest="name", metavar="NAME"
    )
    for name, query in sorted(get_named_queries().items()):
        subparser = query_subparsers.add_parser(
            name, help=query.__doc__.replace("%", "%%")
        )
        subparser.add_argument(
            "parameters",
            nargs="*",
            metavar="PARAMETER=VALUE",
            help=", ".join(_get_query_parameters(query)),
        )


def _build_ingest_config(options: Options) -> Intake:
    return Intake(
        options.input, options.checkpoints, options.files_per_batch, options.every
    )


def _load_webhooks(warehouse: Warehouse, options: Options) -> None:
    webhook_loader.start(
        warehouse, ENDPOINTS[options.endpoint], _build_ingest_config(options)
    ).awaitTermination()


def _follow(warehouse: Warehouse, options: Options) -> DataFrame:
    view = STREAMING_VIEWS[options.view]
    view.start(warehouse, _build_ingest_config(options)).awaitTermination()
    return view.read(warehouse)


def _reconcile(warehouse: Warehouse, options: Options) -> DataFrame:
    reconciliation.run(warehouse, options.tolerance)
    return reconciliation.summary(warehouse)


def _reconcile_cash(warehouse: Warehouse, options: Options) -> DataFrame:
    cash_on_delivery.run(warehouse, options.as_of, options.days)
    return cash_on_delivery.read(warehouse)


def _lockouts(warehouse: Warehouse, _options: Options) -> DataFrame:
    lockouts.run(warehouse)
    return lockouts.read(warehouse)


def _replay(warehouse: Warehouse, options: Options) -> DataFrame:
    """Replay quarantined deliveries. Secrets are read from a file to keep them out of process lists and scheduler logs."""
    lines = (
        options.former_secrets.read_text(encoding="utf-8").splitlines()
        if options.former_secrets
        else []
    )
    replay.run(warehouse, [secret for secret in lines if secret])
    return replay.read(warehouse)


def _superseded(warehouse: Warehouse, _options: Options) -> None:
    for spec in (*INCREMENTAL_TABLES.values(), *OVERWRITE_TABLES):
        for path in warehouse.table(spec).superseded_loads():
            print(path)


def _onboard(warehouse: Warehouse, options: Options) -> DataFrame:
    store_ids = options.stores or onboarding.find_new_stores(warehouse)
    onboarding.run(warehouse, store_ids)
    return onboarding.summary(warehouse, store_ids)


def _compact(warehouse: Warehouse, options: Options) -> None:
    for name in options.names:
        warehouse.table(INCREMENTAL_TABLES[name]).compact()


def _dashboard(warehouse: Warehouse, options: Options) -> DataFrame:
    use_precomputed = (
        not options.recompute
        and warehouse.table(live_dashboard.DAILY_SUMMARY).live_loads()
    )
    serve = live_dashboard.serve if use_precomputed else dashboard.serve
    return serve(
        warehouse, options.store, options.saved, options.first, options.last
    ).sort("business_date")


def _get_query_parameters(query: Callable[..., DataFrame]) -> dict[str, type]:
    parameters = inspect.signature(query).parameters
    return {
        name: param.annotation
        for name, param in parameters.items()
        if param.kind is param.KEYWORD_ONLY
    }


def _query(warehouse: Warehouse, options: Options) -> DataFrame:
    query = get_named_queries()[options.name]
    param_types = _get_query_parameters(query)
    converters = {int: int, date: date.fromisoformat, datetime: instant}
    kwargs = (
        {"tables_dir": warehouse.tables_dir}
        if "tables_dir" in inspect.signature(query).parameters
        else {}
    )
    for parameter in options.parameters:
        name, _, raw_value = parameter.partition("=")
        if name not in param_types:
            raise SystemExit(
                f"{options.name} has no parameter {name!r}. It takes: {', '.join(param_types) or 'none'}."
            )
        kwargs[name] = converters.get(param_types[name], str)(raw_value)
    return query(warehouse.spark, warehouse.data_dir, **kwargs)
