"""Reconcile cash-on-delivery collections against courier remittances and persist all findings."""

from datetime import datetime

from pyspark.sql import DataFrame

from tillbook.operators.reconcile import reconcile_remittances
from tillbook.operators.state import ORDER_KEY
from tillbook.operators.tracking import with_shipment_status
from tillbook.sources.table import TableSpec
from tillbook.sources.warehouse import Warehouse

REMITTANCE_GRACE_DAYS = 14

FINDINGS = TableSpec(
    "remittance_findings",
    {
        "store_id": "string",
        "order_id": "bigint",
        "line_id": "bigint",
        "status": "string",
        **dict.fromkeys(
            [
                "expected_minor",
                "lines",
                "collected_minor",
                "fees_minor",
                "difference_minor",
            ],
            "bigint",
        ),
    },
    (*ORDER_KEY, "line_id"),
)


def run(
    warehouse: Warehouse, as_of: datetime, days_allowed: int = REMITTANCE_GRACE_DAYS
) -> None:
    """Overwrite the findings table.

    Cash is overdue if, at ``as_of``, ``days_allowed`` days have passed since delivery with no remittance.
    """
    shipments = with_shipment_status(warehouse.shipments(), warehouse.scans())
    orders = warehouse.order_headers()
    captures = warehouse.captures()
    remittances = warehouse.remittances()
    warehouse.table(FINDINGS).replace(
        reconcile_remittances(
            orders, captures, shipments, remittances, as_of, days_allowed
        )
    )


def read(warehouse: Warehouse) -> DataFrame:
    """Return the findings from the latest run."""
    return warehouse.table(FINDINGS).read()
