"""Reshard a corpus using minimum-cost flow to minimize the bytes moved between shards.

A shard is a list of Parquet files, so no shard has to be processed by a single task. The flow is solved from shard
sizes alone. Each source shard retains its leading bytes and transfers the rest in blocks of consecutive rows. Only
files containing such a block are rewritten, map-side and without a shuffle; the new manifest references all other
files unchanged. Nothing is deleted, so the original shard set remains readable.
"""

import json
import re
from collections import Counter
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass, replace
from fractions import Fraction
from itertools import accumulate
from urllib.parse import unquote

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillbook.llm.prefix_sums import with_prefix_sum
from tillbook.llm.rows import unpack_row
from tillbook.llm.transport import min_cost_flow
from tillbook.operators.relational import broadcast_join_if_small
from tillbook.runtime import materialize
from tillbook.sources.files import Location

ROW_OVERHEAD_BYTES = 16
_ROWS_PER_RANGE = 2**12
_MANIFEST_FILE = "manifest.json"
_PARTITION_COLUMN = "tillbook_shard"


def row_size_bytes(text: Column | str = "text") -> Column:
    """Return a document's size in a shard: the UTF-8 byte length of its text (0 if null) plus a fixed overhead."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + ROW_OVERHEAD_BYTES


@dataclass(frozen=True)
class ShardFile:
    """Manifest entry for a Parquet file: its URI, shard, row count and total document size."""

    uri: str
    shard: int
    rows: int
    size: int


@dataclass(frozen=True)
class ShardSet:
    """A sharded corpus. Like Spark's file index for a table, the manifest has one entry per file."""

    spark: SparkSession
    schema: StructType
    shards: int
    files: Sequence[ShardFile]

    @classmethod
    def adopt(cls, spark: SparkSession, path: str, max_shards: int = 256) -> "ShardSet":
        """Wrap a Parquet file or flat directory as one shard per file, assigned round-robin beyond ``max_shards``."""
        df = spark.read.option("recursiveFileLookup", True).parquet(path)
        files = [
            replace(file, shard=i % max_shards)
            for i, file in enumerate(_collect_file_stats(df))
        ]
        return cls(spark, df.schema, min(len(files), max_shards), files)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "ShardSet":
        """Load the shard set that ``reshard`` wrote to ``path``."""
        manifest = json.loads((Location(spark, path) / _MANIFEST_FILE).read_text())
        files = [ShardFile(**file) for file in manifest["files"]]
        return cls(
            spark, StructType.fromJson(manifest["schema"]), manifest["shards"], files
        )

    def sizes(self) -> np.ndarray:
        """Return the size of each shard in bytes."""
        sizes = np.zeros(self.shards, np.int64)
        for file in self.files:
            sizes[file.shard] += file.size
        return sizes

    def read(self) -> DataFrame:
        """Read all documents, adding ``shard`` and ``slot``, a contiguous zero-based index within the shard."""
        entries, row_counts = [], Counter()
        for file in self.files:
            entries.append(
                {
                    "uri": file.uri,
                    "shard": file.shard,
                    "first_slot": row_counts[file.shard],
                }
            )
            row_counts[file.shard] += file.rows
        manifest_schema = pa.schema(
            {"uri": pa.string(), "shard": pa.int32(), "first_slot": pa.int64()}
        )
        manifest_df = self.spark.createDataFrame(
            pa.Table.from_pylist(entries, manifest_schema)
        )
        joined_df = broadcast_join_if_small(
            self._rows([file.uri for file in self.files]), manifest_df, ["uri"]
        )
        return unpack_row(
            joined_df, shard=F.col("shard"), slot=F.col("first_slot") + F.col("index")
        )

    def reshard(
        self,
        capacities: int | Sequence[float],
        target: str,
        cost: Callable[[int, int], int] | None = None,
    ) -> "ShardSet":
        """Redistribute documents into a number of equal shards, or into shards proportional to ``capacities``.

        ``cost(old, new)`` is the integer cost of moving one byte between two different shards, 1 by default. Documents
        are never split, so a shard can deviate from its target size by up to half a document at each end of every
        block it sends or receives. A shard may be empty if an adjacent document exceeds that target size, and all
        shards are empty for empty input. Null and duplicate rows get no special handling, and all columns are
        preserved. ``target`` must be a new directory. The manifest is written last, so an interrupted run leaves no
        loadable shard set.
        """
        target_dir = Location(self.spark, target)
        if target_dir.names():
            raise FileExistsError(f"{target} is not empty.")
        flow = plan_transfers(self.sizes(), capacities, cost)
        blocks = _blocks_by_file(self.files, flow)
        unchanged = [file for file in self.files if file.uri not in blocks]
        rewritten = self._rewrite(blocks, (target_dir / "data").path) if blocks else []

        files = sorted([*unchanged, *rewritten], key=lambda file: file.shard)
        manifest = {
            "schema": self.schema.jsonValue(),
            "shards": flow.shape[1],
            "files": list(map(asdict, files)),
        }
        (target_dir / _MANIFEST_FILE).write_text(json.dumps(manifest))
        return ShardSet(self.spark, self.schema, flow.shape[1], files)

    def _rows(self, uris: Sequence[str]) -> DataFrame:
        paths = [re.sub(r"([\\*?\[\]{}])", r"\\\1", unquote(uri)) for uri in uris]
        return _with_file_position(
            self.spark.read.schema(self.schema)
            .option("recursiveFileLookup", True)
            .parquet(*paths)
        )

    def _rewrite(self, blocks: dict[str, list[dict]], path: str) -> list[ShardFile]:
        """Convert block byte offsets to row indices using only row sizes, then write the full rows to their shards."""
        rows_df = self._rows(list(blocks))
        byte_blocks_df = self.spark.createDataFrame(
            pa.table({"uri": list(blocks), "blocks": list(blocks.values())})
        )
        size, index = F.col("size"), F.col("index")
        sizes_df = materialize(
            rows_df.select("uri", index, row_size_bytes("row.text").alias("size"))
        )
        offsets_df = with_prefix_sum(
            sizes_df, "uri", "index", size, F.floor(index / _ROWS_PER_RANGE)
        )
        row_blocks_df = (
            broadcast_join_if_small(offsets_df, byte_blocks_df, ["uri"])
            .groupBy("uri", _shard_at(F.col("before") + size / 2).alias("shard"))
            .agg(F.min(index).alias("start"))
            .groupBy("uri")
            .agg(
                F.sort_array(F.collect_list(F.struct("start", "shard"))).alias("blocks")
            )
        )
        routed_df = unpack_row(
            broadcast_join_if_small(rows_df, row_blocks_df, ["uri"]),
            **{_PARTITION_COLUMN: _shard_at(index)},
        )
        routed_df.sortWithinPartitions(_PARTITION_COLUMN).write.partitionBy(
            _PARTITION_COLUMN
        ).parquet(path)

        written = _collect_file_stats(
            self.spark.read.schema(self.schema)
            .option("recursiveFileLookup", True)
            .parquet(path)
        )
        return [
            replace(file, shard=int(file.uri.split("/")[-2].split("=")[1]))
            for file in written
        ]


def plan_transfers(
    sizes: np.ndarray,
    capacities: int | Sequence[float],
    cost: Callable[[int, int], int] | None = None,
) -> np.ndarray:
    """Compute the bytes each source shard sends to each target shard. Bytes that stay in their shard cost nothing."""
    weights = [
        Fraction(weight)
        for weight in ([1] * capacities if isinstance(capacities, int) else capacities)
    ]
    if not any(weights) or min(weights) < 0:
        raise ValueError(
            "Capacities must not be negative, and at least one must be positive."
        )
    bytes_per_weight = int(sizes.sum()) / sum(weights)
    demand = np.diff(
        [0, *(round(weight * bytes_per_weight) for weight in accumulate(weights))]
    )
    cost_matrix = np.zeros((len(sizes), len(demand)), np.int64)
    for src, dst in np.ndindex(cost_matrix.shape):
        if src != dst:
            cost_matrix[src, dst] = cost(src, dst) if cost else 1
    return min_cost_flow(sizes, demand, cost_matrix)


def _blocks_by_file(
    files: Sequence[ShardFile], flow: np.ndarray
) -> dict[str, list[dict]]:
    """Return the start offset and target shard of every block, for each file with bytes to move."""
    blocks, shard_offsets = {}, Counter()
    for file in files:
        target_shards = sorted(
            np.flatnonzero(flow[file.shard]).tolist(),
            key=lambda shard: shard != file.shard,
        )
        bounds = list(
            accumulate(
                flow[file.shard, target_shards].tolist(),
                initial=-shard_offsets[file.shard],
            )
        )
        file_blocks = [
            {"start": max(start, 0), "shard": shard}
            for shard, start, end in zip(target_shards, bounds, bounds[1:])
            if start < file.size and end > 0
        ]
        if file_blocks[-1]["shard"] != file.shard:
            blocks[file.uri] = file_blocks
        shard_offsets[file.shard] += file.size
    return blocks


def _shard_at(position: Column) -> Column:
    return F.element_at(
        F.filter("blocks", lambda block: block["start"] <= position), -1
    )["shard"]


def _with_file_position(df: DataFrame) -> DataFrame:
    """Wrap each row of a Parquet scan in a ``row`` struct and add its file ``uri`` and ``index`` within that file."""
    metadata = df.metadataColumn("_metadata")
    uri = F.regexp_replace(metadata["file_path"], r"^(\w+):///", "$1:/")
    return df.select(
        F.struct("*").alias("row"),
        uri.alias("uri"),
        metadata["row_index"].alias("index"),
    )


def _collect_file_stats(df: DataFrame) -> list[ShardFile]:
    """Collect the row count and size of each non-empty file, sorted by URI and with no shard assigned."""
    stats_df = (
        _with_file_position(df)
        .groupBy("uri")
        .agg(F.count("*"), F.sum(row_size_bytes("row.text")))
    )
    return [
        ShardFile(uri, -1, n_rows, size)
        for uri, n_rows, size in sorted(stats_df.collect())
    ]
