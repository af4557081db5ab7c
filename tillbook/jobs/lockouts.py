"""Maintain one alert per lockout, where a vendor rejects a store's token, and close it when access is restored."""

from pyspark.sql import DataFrame

from tillbook.operators.lockouts import (
    INTEGRATION_KEY,
    INTEGRATIONS,
    STOREFRONT_RESOURCES,
    credential_lockouts,
)
from tillbook.sources import pages
from tillbook.sources.table import TableSpec
from tillbook.sources.warehouse import Warehouse

LOCKOUTS = TableSpec(
    "credential_lockouts",
    {
        **dict.fromkeys(INTEGRATION_KEY, "string"),
        **dict.fromkeys(["started_at", "last_refused_at", "recovered_at"], "timestamp"),
        **dict.fromkeys(["refusals", "text_only"], "bigint"),
    },
    (*INTEGRATION_KEY, "started_at"),
    per_store=False,
)


def run(warehouse: Warehouse) -> None:
    """Recompute all lockouts, since a late-arriving page can split a lockout or change its start time.

    Runs logged by the loaders are excluded: they make no vendor calls, so their success does not prove a token is valid.
    """
    api_pages = pages.filter_resources(
        warehouse.inputs.read("api_pages"), [*INTEGRATIONS, *STOREFRONT_RESOURCES]
    )
    lockouts = credential_lockouts(
        pages.validate_pages(api_pages), warehouse.inputs.read("feed_health_log")
    )
    warehouse.table(LOCKOUTS).replace(lockouts)


def read(warehouse: Warehouse) -> DataFrame:
    """Return the lockout alerts. An alert is open while its ``recovered_at`` is null."""
    return warehouse.table(LOCKOUTS).read()
