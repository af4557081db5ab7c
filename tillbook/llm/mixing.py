"""Mix data sources according to target weights, with word-level precision.

Each source's documents are ordered by hash and consumed in that order, over multiple epochs if needed, until the
source's word budget is exhausted. Distributed prefix sums locate the document where that happens. The result is one
cutoff per source, which is applied map-side so that the texts are never shuffled.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbook.llm.prefix_sums import hash_bucket, with_prefix_sum
from tillbook.llm.rows import unpack_row
from tillbook.llm.text import count_words, apply_text_udf
from tillbook.operators.relational import broadcast_join_if_small
from tillbook.runtime import materialize

Weights = Mapping[str | None, float] | Sequence[float]


def allocate_word_budgets(
    docs: DataFrame,
    weights: Weights,
    *,
    volume: float = 1.0,
    max_epochs: int = 1,
    seed: int = 0
) -> DataFrame:
    """Add each row's word count (``size``), its source's ``source_size`` and ``target``, and the words ``taken``.

    ``weights`` is either a mapping from source to weight, where missing sources have weight 0, or a sequence that is
    assigned cyclically to the sources in sorted order. Null counts as a source and sorts last. The total budget is
    ``volume`` times the corpus size. Each source is capped at ``max_epochs`` times its own size, and the excess is
    redistributed to the other sources by weight.

    Per source, ``taken`` sums to the rounded target, with one document taken partially. Rows with the same ID and
    text get the same allocation; if the cutoff falls on them, each is rounded down by less than a word. Null or blank
    text has size 0. The result depends on the rows and the seed, not on row order or partitioning. Long texts are
    counted in full, empty input gives empty output, and existing columns with the output names are overwritten.
    """
    allocation = _compute_allocation(docs, weights, volume, max_epochs, seed)
    return unpack_row(
        allocation,
        **{name: F.col(name) for name in ("size", "source_size", "target", "taken")}
    )


def mix(
    docs: DataFrame,
    weights: Weights,
    *,
    volume: float = 1.0,
    max_epochs: int = 1,
    seed: int = 0
) -> DataFrame:
    """Build the corpus defined by ``allocate_word_budgets``, repeating each row once per epoch that includes it.

    The output has the same columns as the input. The document at a source's cutoff is truncated after its last
    allocated word. Documents with no words are dropped.
    """
    size, taken = F.col("size"), F.col("taken")
    num_epochs = F.coalesce(F.ceil(F.try_divide(taken, size)), F.lit(0)).cast("int")
    exploded = _compute_allocation(docs, weights, volume, max_epochs, seed).select(
        "row",
        size,
        taken,
        F.posexplode(F.array_repeat(F.lit(0), num_epochs)).alias("epoch", "unused"),
    )
    remaining_words = taken - F.col("epoch") * size
    truncated_text = F.array_join(
        F.slice(F.split("row.text", r"(?<=\S)(?=\s)"), 1, remaining_words.cast("int")),
        "",
    )
    return unpack_row(
        exploded,
        text=F.when(remaining_words < size, truncated_text).otherwise(
            F.col("row.text")
        ),
    )


def _compute_allocation(
    docs: DataFrame, weights: Weights, volume: float, max_epochs: int, seed: int
) -> DataFrame:
    weight_values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if not weight_values or min(weight_values) < 0 or volume < 0 or max_epochs < 1:
        raise ValueError(
            "A mix needs weights, none of them negative, a volume of 0 or more, and at least one epoch."
        )
    sized_docs = docs.select(
        F.struct("*").alias("row"),
        # Wrap the source in a struct to make the join key null-safe.
        F.struct("source").alias("origin"),
        F.xxhash64(F.lit(seed), "doc_id", "text").alias("key"),
        apply_text_udf(count_words, "long").alias("size"),
    )
    key_totals = materialize(
        sized_docs.groupBy("origin", "key").agg(
            F.sum("size").alias("words"), F.count("*").alias("copies")
        )
    )
    sources = key_totals.groupBy("origin").agg(F.sum("words").alias("source_size"))
    budgets = materialize(
        _with_budgets(
            sources.withColumn("weight", _source_weight(weights)), volume, max_epochs
        )
    )

    size, key = F.col("size"), F.col("key")
    last_epoch_words = F.when(key < F.col("cut_key"), size).when(
        key == F.col("cut_key"), F.least("cut_words", size)
    )
    plan = materialize(
        budgets.join(_find_epoch_cutoffs(key_totals, budgets), "origin", "left")
    )
    return broadcast_join_if_small(sized_docs, plan, ["origin"]).withColumn(
        "taken", F.col("epochs") * size + last_epoch_words.otherwise(0)
    )


def _source_weight(weights: Weights) -> Column:
    source = F.col("origin.source")
    if isinstance(weights, Mapping):
        weight_cases = [
            F.when(source.eqNullSafe(name), float(weight))
            for name, weight in weights.items()
        ]
        return F.coalesce(*weight_cases, F.lit(0.0))
    source_index = F.row_number().over(Window.orderBy(source.asc_nulls_last())) - 1
    return F.lit([float(weight) for weight in weights])[source_index % len(weights)]


def _with_budgets(sources: DataFrame, volume: float, max_epochs: int) -> DataFrame:
    """Add each source's ``target``, split into full ``epochs`` and a remainder in words (``rest``).

    Uses water-filling: sources saturate in order of their cap-to-weight ratio. Assuming that the first k sources are
    saturated gives a candidate ``level`` (words per unit weight) for the others, and the highest candidate is the
    true level. The unpartitioned windows process only one row per source.
    """
    size = F.col("source_size")
    weight = F.col("weight")
    cap = max_epochs * size
    saturation_window = Window.orderBy(
        F.try_divide(cap, weight).asc_nulls_last(), "origin"
    )
    full_window = saturation_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    remaining_words = volume * F.sum(size).over(full_window) - (
        F.sum(cap).over(saturation_window) - cap
    )
    remaining_weight = (
        F.sum(weight).over(full_window) - F.sum(weight).over(saturation_window) + weight
    )
    budget = F.round("target").cast("long")
    return (
        sources.withColumn(
            "level", F.when(weight > 0, remaining_words / remaining_weight)
        )
        .withColumn(
            "target",
            F.least(
                cap.cast("double"),
                weight * F.coalesce(F.max("level").over(full_window), weight),
            ),
        )
        .withColumn(
            "epochs", F.call_function("div", budget, F.greatest(size, F.lit(1)))
        )
        .withColumn("rest", budget - F.col("epochs") * size)
    )


def _find_epoch_cutoffs(key_totals: DataFrame, budgets: DataFrame) -> DataFrame:
    """For each source with a partial last epoch, return the cutoff key and the words to take from each row with it."""
    cumulative = with_prefix_sum(
        key_totals,
        "origin",
        "key",
        F.col("words"),
        hash_bucket(key_totals.sparkSession, "key"),
    )
    remaining_words = F.col("rest") - F.col("before")
    return (
        broadcast_join_if_small(
            cumulative, budgets.select("origin", "rest"), ["origin"]
        )
        .where((remaining_words > 0) & (remaining_words <= F.col("words")))
        .select(
            "origin",
            F.col("key").alias("cut_key"),
            F.floor(remaining_words / F.col("copies")).alias("cut_words"),
        )
    )
