"""Merge-on-read Parquet tables with upsert support.

Each write appends one load, partitioned by store, and reads resolve the current version of each key. The cost of an
upsert therefore depends on its own size, not the table's. Loads are committed atomically, and concurrent writers are
supported. Tiered compaction merges small loads into progressively larger bundles, so the number of live loads grows
logarithmically with the number of upserts.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.operators.relational import (
    first_per_key,
    union_by_name,
    range_pruned_semi_join,
)
from tillbook.runtime import estimate_size_bytes, run_concurrently
from tillbook.sources import schemas
from tillbook.sources.files import Location
from tillbook.sources.inputs import create_stream_reader
from tillbook.sources.loads import (
    BASE,
    BUNDLE,
    DELTA,
    FOLDER_COLUMNS,
    Listing,
    Loads,
    kind_of,
)

Transform = Callable[[DataFrame], DataFrame]

# Number of loads in a tier that triggers compaction into the next tier, run by the job that writes the last load.
COMPACTION_FAN_IN = 16

_SMALL_LOAD_BYTES = 8 * 2**20
_SMALL_LOAD_WRITERS = 8
_SMALL_PAGE_OPTIONS = {
    "parquet.page.row.count.limit": 16,
    "parquet.page.size.row.check.min": 16,
}
# Any more comparisons would exceed the codegen size limit for a single method.
_MAX_PUSHDOWN_KEYS = 400


@dataclass(frozen=True)
class TableSpec:
    """A table's schema, key, merge logic and storage options.

    ``fold`` merges row versions into current rows; by default, the latest load wins for each key. ``prune`` drops
    obsolete versions, and is only needed when a current row is derived from several versions. Disable ``per_store``
    for tables that are always read across all stores, to write one file per load instead of partitioning by store.

    A ``logged`` table retains every upserted row, even after compaction. An ``indexed`` table is sorted by key and
    written with small Parquet pages, so a point lookup reads one page per load.
    """

    name: str
    schema: schemas.Schema
    key: tuple[str, ...]
    fold: Transform | None = None
    prune: Transform | None = None
    per_store: bool = True
    logged: bool = False
    indexed: bool = False

    def __post_init__(self) -> None:
        if self.logged and not self.fold:
            raise ValueError(
                f"The logged table {self.name} needs a fold, since a load may hold a key several times."
            )

    def current(self, versions_df: DataFrame) -> DataFrame:
        """Merge row versions into one current row per key."""
        current_df = (
            self.fold(versions_df)
            if self.fold
            else first_per_key(versions_df, self.key, F.desc("load"))
        )
        return current_df.drop("load")

    def pruned(self, versions_df: DataFrame) -> DataFrame:
        """Return the minimal set of versions that yields the same current rows, regardless of later upserts."""
        return self.prune(versions_df) if self.prune else self.current(versions_df)


class Table:
    """A table made up of loads on top of optional history: rows that predate the first load and are read in place."""

    def __init__(
        self,
        spec: TableSpec,
        location: Location,
        history: Callable[[], DataFrame] | None = None,
    ) -> None:
        self.spec = spec
        self.location = location
        self._loads = Loads(location)
        self._history = history

    def read(self) -> DataFrame:
        """Return a snapshot of the current rows, unaffected by later writes."""
        loads = self.live_loads()
        versions_df = self._versions(loads)
        if list(map(kind_of, loads)) == [BASE] and not self.spec.prune:
            return versions_df.drop("load")
        return self.spec.current(versions_df)

    def read_where(
        self, condition: Column, key_filter: Column | None = None
    ) -> DataFrame:
        """Return the current rows matching ``condition`` and ``key_filter``, merging only candidate keys.

        The condition is pushed down to the scan to find candidate keys. All versions of those keys are then merged,
        because a later version may no longer match.
        """
        versions_df = (
            self.versions() if key_filter is None else self.versions().where(key_filter)
        )
        return self.spec.current(
            range_pruned_semi_join(
                versions_df, versions_df.where(condition), self.spec.key
            )
        ).where(condition)

    def versions(self) -> DataFrame:
        """Return all live row versions without merging them."""
        return self._versions(self.live_loads())

    def versions_of(
        self, lookup_df: DataFrame, key_cols: Sequence[str] | None = None
    ) -> DataFrame:
        """Return the loaded versions that match ``lookup_df`` on the table key, or on its prefix ``key_cols``.

        For a small batch, the keys are pushed down to the scan, which reads only matching pages of an indexed table.
        """
        key_cols = list(key_cols or self.spec.key)
        loads = self.live_loads()
        versions_df = self._scan(loads)
        if not loads:
            return versions_df
        lookup_keys = (
            lookup_df.select(key_cols)
            .dropna()
            .distinct()
            .limit(_MAX_PUSHDOWN_KEYS + 1)
            .toArrow()
        )
        if lookup_keys.num_rows > _MAX_PUSHDOWN_KEYS:
            return range_pruned_semi_join(versions_df, lookup_df, key_cols)
        candidates_df = versions_df.where(
            _equals_any(
                F.col(key_cols[0]), lookup_keys[key_cols[0]].unique().to_pylist()
            )
        )
        return candidates_df.join(
            F.broadcast(self.location.spark.createDataFrame(lookup_keys)),
            key_cols,
            "left_semi",
        )

    def changes(self) -> DataFrame:
        """Return the change log: all upserted rows for a logged table, otherwise those since the last compaction."""
        return self._scan(self._loads.listing().logged).drop("load")

    def follow(self, files_per_batch: int | None = None) -> DataFrame:
        """Stream the existing ``changes`` and all later upserts, with at-least-once delivery.

        Only bundles that exist at startup are read. These are needed because their source deltas may have expired.
        """
        # Spark puts partition columns last, and a stream cannot change its column order later.
        partition_cols = (
            [*FOLDER_COLUMNS, "store_id"] if self.spec.per_store else FOLDER_COLUMNS
        )
        data_schema = {
            name: data_type
            for name, data_type in self.spec.schema.items()
            if name not in partition_cols
        }
        reader = create_stream_reader(
            self.location.spark,
            data_schema | dict.fromkeys(partition_cols, "string"),
            files_per_batch,
        )
        self.location.create_folder()
        load_glob = self.location.pattern(
            f"era=*/span=*/load=*-{{{DELTA},{BUNDLE}*}}-*"
        )
        stream_df = reader.option("basePath", self.location.path).parquet(load_glob)
        initial_bundles = [
            name.rpartition("=")[2]
            for name in self._loads.listing().logged
            if kind_of(name) != DELTA
        ]
        return stream_df.where(
            F.col("load").contains(DELTA) | F.col("load").isin(initial_bundles)
        ).select(*self.spec.schema)

    def live_loads(self) -> list[str]:
        """Return the names of the loads in the current snapshot."""
        return self._loads.listing().live

    def superseded_loads(self) -> list[str]:
        """Return the paths of loads that new reads no longer need. Deleting them affects no table, log or report."""
        return [(self.location / name).path for name in self._loads.superseded()]

    def upsert(self, df: DataFrame) -> None:
        """Upsert rows by appending them as new versions. This operation is idempotent."""
        upsert_concurrently([(self, df)])

    def insert_missing(self, df: DataFrame) -> None:
        """Deduplicate rows by key and insert those whose key is not yet in the table."""
        key_cols = list(self.spec.key)
        self.upsert(
            df.dropDuplicates(key_cols).join(
                self.versions().select(key_cols), key_cols, "left_anti"
            )
        )

    def replace(self, df: DataFrame) -> None:
        """Overwrite the table with ``df``, which must have unique keys."""
        self._rebase(self._loads.listing(), df)

    def compact(self) -> None:
        """Compact history and loads into one load, dropping superseded versions. Concurrent upserts are safe."""
        if self.spec.logged:
            self.bundle()
        snapshot = self._loads.listing()
        self._rebase(snapshot, self.spec.pruned(self._versions(snapshot.live)))

    def bundle(self, tier: int = 1) -> None:
        """Compact the deltas and bundles below ``tier`` into one bundle. On conflict, the first job to commit wins."""
        snapshot = self._loads.listing()
        source_kinds = [_kind_for_tier(lower_tier) for lower_tier in range(tier)]
        source_loads = [name for name in snapshot.live if kind_of(name) in source_kinds]
        if not source_loads:
            return
        compacted_df = (
            self._scan(source_loads)
            if self.spec.logged
            else self.spec.pruned(self._scan(source_loads))
        )
        bundle = self._loads.file(
            self._stage(compacted_df), _kind_for_tier(tier), snapshot.next_number
        )
        latest = self._loads.listing()
        if set(source_loads) <= set(latest.live):
            live, logged = (
                [name for name in names if name not in source_loads]
                for names in (latest.live, latest.logged)
            )
            self._loads.publish_manifest(
                latest,
                [*live, bundle],
                [*logged, bundle] if self.spec.logged else logged,
            )

    def create_stores(self, store_ids: Sequence[str]) -> None:
        """Create a partition with an empty file for each store, so that any Parquet reader can find the schema."""
        if not store_ids:
            return
        staging_dir = self._loads.staging()
        empty_df = schemas.empty(self.location.spark, self.spec.schema).drop("store_id")
        for store_id in store_ids:
            empty_df.write.parquet(
                (staging_dir / f"store_id={_escape_partition_value(store_id)}").path
            )
        self._loads.publish_delta(staging_dir)

    def _rebase(self, snapshot: Listing, df: DataFrame) -> None:
        base = self._loads.file(self._stage(df), BASE, snapshot.next_number)
        latest = self._loads.listing()
        concurrent_loads = [name for name in latest.live if name not in snapshot.live]
        logged = [
            name
            for name in latest.logged
            if self.spec.logged or name in concurrent_loads
        ]
        self._loads.publish_manifest(latest, [base, *concurrent_loads], logged)

    def _bundle_if_due(self, live_loads: list[str]) -> None:
        """Compact full tiers. If the new bundle would fill its own tier, cascade to the next in the same pass."""
        kinds, tier = list(map(kind_of, live_loads)), 0
        while kinds.count(_kind_for_tier(tier)) + (tier > 0) >= COMPACTION_FAN_IN:
            tier += 1
        if tier:
            self.bundle(tier)

    def _versions(self, loads: list[str]) -> DataFrame:
        if self._history is None or BASE in map(kind_of, loads):
            return self._scan(loads)
        history_df = schemas.conform_to_schema(
            self._history(), {**self.spec.schema, "load": "string"}
        )
        return union_by_name([history_df, self._scan(loads)]) if loads else history_df

    def _scan(self, loads: list[str]) -> DataFrame:
        spark = self.location.spark
        schema = {**self.spec.schema, "load": "string"}
        if not loads:
            return schemas.empty(spark, schema)
        reader = spark.read.schema(schemas.to_ddl(schema)).option(
            "basePath", self.location.path
        )
        return reader.parquet(
            *[(self.location / name).path for name in loads]
        ).selectExpr(*schema)

    def _stage(self, df: DataFrame) -> Location:
        df = schemas.conform_to_schema(df, self.spec.schema)
        staging_dir = self._loads.staging()
        partition_cols = ["store_id"] if self.spec.per_store else []
        if self.spec.indexed:
            df = df.orderBy(*partition_cols, *self.spec.key)
        elif partition_cols and estimate_size_bytes(df) <= _SMALL_LOAD_BYTES:
            # File creation dominates the cost of a small load, and rebalancing would write all files from one task.
            df = df.repartition(_SMALL_LOAD_WRITERS, *partition_cols)
        elif partition_cols:
            df = df.hint("rebalance", *partition_cols)
        df.write.options(
            **(_SMALL_PAGE_OPTIONS if self.spec.indexed else {})
        ).partitionBy(partition_cols).parquet(staging_dir.path)
        return staging_dir


def upsert_concurrently(upserts: Sequence[tuple[Table, DataFrame]]) -> None:
    """Stage several upserts concurrently, then commit them sequentially in the given order."""
    spark = upserts[0][0].location.spark
    staging_dirs = run_concurrently(
        spark, [partial(table._stage, df) for table, df in upserts]
    )
    published = [
        (table, table._loads.publish_delta(staging_dir))
        for (table, _), staging_dir in zip(upserts, staging_dirs)
    ]
    for table, listing in dict(published).items():
        table._bundle_if_due(listing.live)


def _kind_for_tier(tier: int) -> str:
    return f"{BUNDLE}{tier}" if tier else DELTA


def _equals_any(column: Column, values: Sequence) -> Column:
    """Build a balanced OR tree of equality predicates.

    Parquet page skipping uses every equality in the tree, but only the minimum and maximum of an ``IN`` list.
    """
    if len(values) < 2:
        return column == values[0] if values else F.lit(False)
    mid = len(values) // 2
    return _equals_any(column, values[:mid]) | _equals_any(column, values[mid:])


def _escape_partition_value(value: str) -> str:
    """Percent-encode a partition value for use in a directory name."""
    return "".join(
        c if c.isalnum() or c in "-_." or not c.isascii() else f"%{ord(c):02X}"
        for c in value
    )
