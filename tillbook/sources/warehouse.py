"""Single entry point for accessing all data for a group of stores."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.operators import state
from tillbook.operators.calendar import coarse_period_predicate
from tillbook.operators.relational import broadcast_join_if_small, union_by_name
from tillbook.operators.tracking import map_codes_to_statuses
from tillbook.runtime import materialize, new_scratch_path
from tillbook.sources import catalog, pages, schemas
from tillbook.sources.files import Location
from tillbook.sources.inputs import InputFolder
from tillbook.sources.table import Table, TableSpec

# Maps each history input to the warehouse tables that store its newer rows, using the same columns.
_TABLES_BY_HISTORY_INPUT = {
    "order_events": (catalog.ORDERS,),
    "fulfillment_events": (catalog.FULFILLMENTS,),
    "gateway_events": (catalog.PAYMENTS, catalog.REFUNDS, catalog.PAYOUTS),
    "ad_snapshots": (catalog.AD_SPEND,),
    "shipments": (catalog.SHIPMENTS,),
    "feed_health_log": (catalog.HEALTH_LOG,),
}


class Warehouse:
    """Combines the config and history in ``data_dir`` with the data that jobs have loaded into ``tables_dir``.

    History is read in place and never modified, so the first load needs no migration. ``tables_dir`` defaults to
    the ``tables`` subdirectory of ``data_dir``. With ``history=False``, tables return only loaded rows.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        tables_dir: str | None = None,
        *,
        history: bool = True,
    ) -> None:
        self.spark = spark
        self.data_dir = str(data_dir)
        self.tables_dir = str(tables_dir or f"{data_dir}/tables")
        self.inputs = InputFolder(spark, self.data_dir)
        self._with_history = history

    @classmethod
    def for_trial(cls, spark: SparkSession, data_dir: str) -> "Warehouse":
        """Create a warehouse that starts with history only and writes to a new directory in shared scratch storage."""
        return cls(spark, data_dir, new_scratch_path(spark, "tables"))

    def without_history(self) -> "Warehouse":
        """Return a view of the same tables that excludes history."""
        return Warehouse(self.spark, self.data_dir, self.tables_dir, history=False)

    def table(self, spec: TableSpec) -> Table:
        """Return the table for ``spec``, for reading or writing."""
        read_history = (
            partial(self._history, spec)
            if self._with_history and spec in catalog.FEED_TABLES
            else None
        )
        return Table(
            spec, Location(self.spark, self.tables_dir) / spec.name, read_history
        )

    def stores(self) -> DataFrame:
        """Return the store registry."""
        return self.inputs.read("stores")

    def store_feeds(self) -> DataFrame:
        """Return the feeds configured for each store, with their cadences and signing secrets."""
        return self.inputs.read("store_feeds")

    def orders(self) -> DataFrame:
        """Return the current row for each order, including cancelled orders."""
        return self.table(catalog.ORDERS).read()

    def orders_near(self, start_date: date, end_date: date) -> DataFrame:
        """Return the current orders created within the date range in any time zone, without merging other orders."""
        return self.table(catalog.ORDERS).read_where(
            coarse_period_predicate("created_at", start_date, end_date)
        )

    def order_headers(self) -> DataFrame:
        """Return the current orders without line items, materialized for reports that read them repeatedly."""
        headers_df = self.orders().select(
            *state.ORDER_KEY, "order_ref", "created_at", "total_minor", "cancelled_at"
        )
        return materialize(headers_df)

    def fulfillments(self) -> DataFrame:
        """Return the current row for each fulfillment."""
        return self.table(catalog.FULFILLMENTS).read()

    def payments(self) -> DataFrame:
        """Return one row per payment, whether captured or failed."""
        return self.table(catalog.PAYMENTS).read()

    def captures(self) -> DataFrame:
        """Return one row per captured payment."""
        return state.current_payments(
            state.captures(self.table(catalog.PAYMENTS).versions())
        )

    def refunds(self) -> DataFrame:
        """Return one row per refund."""
        return self.table(catalog.REFUNDS).read()

    def payouts(self) -> DataFrame:
        """Return one row per payment gateway payout."""
        return self.table(catalog.PAYOUTS).read()

    def ad_spend(self) -> DataFrame:
        """Return one row per ad account, campaign and day."""
        return self.table(catalog.AD_SPEND).read()

    def shipments(self) -> DataFrame:
        """Return one row per courier and waybill. History already has this grain, so reading it alone needs no shuffle."""
        table = self.table(catalog.SHIPMENTS)
        return table.read() if table.live_loads() else table.versions().drop("load")

    def scans(self) -> DataFrame:
        """Return all courier scans. Duplicates are kept because they do not affect any report."""
        return self.table(catalog.SCANS).versions()

    def remittances(self) -> DataFrame:
        """Return one row per line of the couriers' cash-on-delivery statements."""
        return state.remittance_lines(self.inputs.read("cod_remittances"))

    def products(self) -> DataFrame:
        """Return the current row for each product."""
        return self.table(catalog.PRODUCTS).read()

    def customers(self) -> DataFrame:
        """Return the current row for each customer."""
        return self.table(catalog.CUSTOMERS).read()

    def runs(self) -> DataFrame:
        """Return the feed health log. Historical rows may contain duplicates."""
        loaded_df = self.table(catalog.HEALTH_LOG).read()
        return (
            union_by_name([self.inputs.read("feed_health_log"), loaded_df])
            if self._with_history
            else loaded_df
        )

    def log(self, name: str) -> DataFrame:
        """Union a history table such as ``order_events`` with all rows ingested since, keeping duplicates."""
        change_dfs = [
            _filter_ingested_changes(self.table(spec).changes())
            for spec in _TABLES_BY_HISTORY_INPUT[name]
        ]
        return union_by_name(
            [self.inputs.read(name), *change_dfs] if self._with_history else change_dfs
        )

    def follow_loads(
        self, name: str, files_per_batch: int | None = None
    ) -> list[DataFrame]:
        """Return change streams of the ingested rows that extend an input table. Landing tables have none."""
        return [
            _filter_ingested_changes(self.table(spec).follow(files_per_batch))
            for spec in _TABLES_BY_HISTORY_INPUT.get(name, ())
        ]

    def _history(self, spec: TableSpec) -> DataFrame:
        for name, specs in _TABLES_BY_HISTORY_INPUT.items():
            if spec in specs:
                return self.inputs.read(name)
        if spec is catalog.SCANS:
            return map_codes_to_statuses(
                self.inputs.read("tracking_scans"), self.inputs.read("courier_codes")
            )
        return (
            self._unloaded_records(spec)
            if self.inputs.has("api_pages")
            else schemas.empty(self.spark, spec.schema)
        )

    def _unloaded_records(self, spec: TableSpec) -> DataFrame:
        """Extract records from unsynced API pages as history for products and customers, which have no other source."""
        pages_df = pages.filter_resources(self.inputs.read("api_pages"), [spec.name])
        table = self.without_history().table(spec)
        if table.live_loads():
            loaded_pages_df = (
                table.versions()
                .select(F.col("landed_id").alias("page_id"), "store_id")
                .distinct()
            )
            pages_df = broadcast_join_if_small(
                pages_df, loaded_pages_df, ["page_id", "store_id"], "left_anti"
            )
        return pages.extract_records(pages_df, spec.name)


def _filter_ingested_changes(changes_df: DataFrame) -> DataFrame:
    """Exclude backfilled and imported rows from a change log, since they did not come from a landing table."""
    return (
        changes_df.where(F.col("landed_id").isNotNull())
        if "landed_id" in changes_df.columns
        else changes_df
    )
