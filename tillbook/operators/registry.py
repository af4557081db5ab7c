"""Store registry lookups."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.operators.relational import broadcast_join_if_small


def with_currency(df: DataFrame, stores: DataFrame) -> DataFrame:
    """Add each store's ``currency``, which is null for an unregistered store."""
    return broadcast_join_if_small(
        df, stores.select("store_id", "currency"), ["store_id"]
    )


def resolve_active_store(
    stores: DataFrame, requested_id: str | None = None, saved_id: str | None = None
) -> str | None:
    """Return ``requested_id`` if registered, else ``saved_id`` if registered, else the first store in the registry.

    The id is collected to the driver so that filtering on it enables partition pruning. Returns None if the
    registry is empty.
    """
    preference_order = [
        F.col("store_id").eqNullSafe(store_id).desc()
        for store_id in (requested_id, saved_id)
    ]
    active_store = (
        stores.orderBy(*preference_order, "ordinal", "store_id")
        .select("store_id")
        .first()
    )
    return active_store["store_id"] if active_store else None


def filter_active_store(
    df: DataFrame, stores: DataFrame, requested_id: str | None, saved_id: str | None
) -> DataFrame:
    """Filter ``df`` to the active store."""
    return df.where(
        F.col("store_id") == resolve_active_store(stores, requested_id, saved_id)
    )


def find_stores_without_rows(stores: DataFrame, df: DataFrame) -> list[str]:
    """Return the ids of registered stores with no rows in ``df``. The collected result is bounded by registry size."""
    missing_stores = stores.select("store_id").subtract(
        df.select("store_id").distinct()
    )
    return sorted(row["store_id"] for row in missing_stores.collect())
