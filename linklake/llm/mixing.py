"""Mix sources to target weights, ordered so that every contiguous range matches those weights.

Each source's documents are shuffled, concatenated and split into fixed-size blocks. Slots in the
mixture are assigned to sources by mapping the van der Corput sequence onto the cumulative weights.
A source's n-th slot gets its n-th block. Because the sequence has low discrepancy, the first n
slots give each source its share to within about log n blocks, whereas random sampling would be
off by sqrt(n).

Only built-in DataFrame functions are used. Texts are read once, to count words. No step puts a
whole source in one task: ranks are computed in closed form, and offsets by a two-level prefix sum.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linklake.common.joins import lookup
from linklake.common.ordering import add_row_numbers
from linklake.common.scratch import materialize, materialize_counted
from linklake.llm.batches import unused_column_name

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_POINTS_PER_CELL = 4096


@dataclass(frozen=True)
class MixturePlan:
    """A plan that maps word ranges of documents to positions in the mixture.

    `sizes` has one row per document, `sources` one per source, and `schedule` one per block.
    In all three, `key` identifies the source and is never null.
    """

    sizes: DataFrame
    sources: DataFrame
    schedule: DataFrame
    n_documents: int
    block_words: int
    seed: int

    @classmethod
    def plan(
        cls,
        docs: DataFrame,
        weights: DataFrame,
        budget: float = 1.0,
        max_epochs: int = 1,
        block_words: int = 2048,
        seed: int = 0,
    ) -> Self:
        """Allocate `budget` times the word count of `docs` across sources according to `weights`.

        `docs` has `doc_id`, `source` and `text`, and `weights` has `source` and `weight`. A source
        is capped at `max_epochs` times its size; any shortfall is redistributed to the others.

        Null is a valid source, and sources without a positive weight contribute nothing. Words are
        split on ASCII whitespace, so a null or blank text has none. Rows with the same id and
        source count as one document, with their sizes summed. Rows with a null id are dropped. The
        result is deterministic for a given input and `seed`, regardless of partitioning. Other
        columns are ignored, and empty input produces an empty mixture.
        """
        n_words = F.zeroifnull(F.regexp_count("text", F.lit(_WORD_PATTERN)))
        sizes, corpus_stats = materialize_counted(
            docs.where("doc_id IS NOT NULL")
            .select(_source_key(), "doc_id", n_words.alias("size"))
            .groupBy("key", "doc_id")
            .agg(F.sum("size").alias("size")),
            n_words=F.sum("size"),
        )
        weights = weights.where("weight > 0 AND weight < double('inf')")
        sources, source_stats = materialize_counted(
            sizes.unionByName(
                weights.select(_source_key(), "weight"), allowMissingColumns=True
            )
            .groupBy("key")
            .agg(
                F.sum("size").alias("source_size"),
                F.zeroifnull(F.sum("weight")).alias("weight"),
            )
            .where("source_size IS NOT NULL")
        )
        target = _target(sources, budget * (corpus_stats["n_words"] or 0), max_epochs)
        quotas = (
            sources.withColumns({"target": target, "order": F.xxhash64("key")})
            .withColumn("quota", F.round("target").cast("bigint"))
            .withColumn("n_blocks", F.ceil(F.col("quota") / block_words))
        )
        sources, block_stats = materialize_counted(
            _with_offsets(quotas, [], "key", "n_blocks", source_stats["n_rows"]),
            total=F.sum("n_blocks"),
        )
        schedule = _build_schedule(sources, block_stats["total"] or 0)
        return cls(sizes, sources, schedule, corpus_stats["n_rows"], block_words, seed)

    def pieces(self) -> DataFrame:
        """Return the mixture as word spans, to be read in order of `slot` and `position`.

        Each span covers `n_words` words of document `doc_id`, starting at `first_word`, in a given
        `epoch`. The spans of a slot form one full block, except in a source's last slot.
        """
        n_epochs = F.ceil(F.col("quota") / F.col("source_size"))
        doc_epochs = (
            lookup(
                self.sizes,
                self.sources.select("key", "source_size", "quota"),
                "key",
                "inner",
            )
            .where("size > 0 AND quota > 0")
            .withColumn("epoch", F.explode(F.sequence(F.lit(0), n_epochs - 1)))
            .withColumn("order", F.xxhash64(F.lit(self.seed), "epoch", "doc_id"))
        )
        size = self.block_words
        return (
            _with_offsets(
                doc_epochs, ["key", "epoch"], "doc_id", "size", self.n_documents
            )
            .withColumn("start", F.expr("epoch * source_size + offset"))
            .withColumn("stop", F.expr("least(start + size, quota)"))
            .where("start < stop")
            .selectExpr(
                "*",
                f"explode(sequence(start div {size}, (stop - 1) div {size})) AS block",
            )
            .join(self.schedule, ["key", "block"])
            .selectExpr(
                "slot",
                f"greatest(start - block * {size}, 0) AS position",
                "key",
                "doc_id",
                "size",
                "epoch",
                f"greatest(block * {size} - start, 0) AS first_word",
                f"least(stop, (block + 1) * {size}) - greatest(start, block * {size}) AS n_words",
            )
        )

    def report(self) -> DataFrame:
        """Return each document's `size` and words `taken`, with its source's size and `target`."""
        words_taken = (
            self.pieces().groupBy("key", "doc_id").agg(F.sum("n_words").alias("taken"))
        )
        return (
            lookup(
                self.sizes,
                self.sources.select("key", "source_size", "target"),
                "key",
                "inner",
            )
            .join(words_taken, ["key", "doc_id"], "left")
            .fillna({"taken": 0})
            .select("doc_id", "size", "source_size", "target", "taken", "key.source")
        )

    def apply(self, docs: DataFrame) -> DataFrame:
        """Return the rows of `docs`, unchanged, once per occurrence in the mixture.

        Texts are never truncated: the document that crosses a source's quota is kept if at least
        half of it fits. Each partition is sorted in schedule order.
        """
        doc_key_col = unused_column_name(docs, "document")
        slot_col = unused_column_name(docs, "slot")
        doc_epochs = (
            self.pieces()
            .groupBy("key", "doc_id", "epoch", "size")
            .agg(
                F.sum("n_words").alias("taken"),
                F.min(F.struct("slot", "position")).alias(slot_col),
            )
            .where("2 * taken >= size")
            .select(F.struct("key", "doc_id").alias(doc_key_col), slot_col)
        )
        keyed_docs = docs.withColumn(doc_key_col, F.struct(_source_key(), "doc_id"))
        joined = keyed_docs.join(
            materialize(doc_epochs).hint("shuffle_hash"), doc_key_col
        )
        return joined.sortWithinPartitions(slot_col).drop(doc_key_col, slot_col)


def assign_cyclic_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign each `source` a `weight` from `cycle`, round-robin in code point order, null last."""
    numbered = add_row_numbers(
        docs.select(_source_key()).distinct(), ["key"], "number", as_table=True
    )
    weight = F.lit(list(map(float, cycle)))[
        ((F.col("number") - 1) % len(cycle)).cast("int")
    ]
    return numbered.select("key.source", weight.alias("weight"))


def _source_key() -> Column:
    return F.struct(F.isnull("source").alias("is_null"), "source").alias("key")


def _target(sources: DataFrame, n_words: float, max_epochs: int) -> Column:
    """Return each source's share of `n_words`, redistributing the shortfall of capped sources."""
    cap = F.col("source_size") * max_epochs
    words_per_weight, prev_n_capped = 0.0, -1
    while True:
        share = F.col("weight").cast("double") * words_per_weight
        n_capped, capped_words, uncapped_weight = sources.agg(
            F.count_if(share >= cap),
            F.zeroifnull(F.sum(F.when(share >= cap, cap))),
            F.sum(F.when(share < cap, F.col("weight"))).cast("double"),
        ).first()
        if n_capped <= prev_n_capped or not uncapped_weight:
            return F.least(share, cap.cast("double"))
        words_per_weight = (n_words - capped_words) / uncapped_weight
        prev_n_capped = n_capped


def _build_schedule(sources: DataFrame, n_slots: int) -> DataFrame:
    """Map each zero-based `slot` to a source `key` and a `block` of that source.

    Points are scaled to integers, and each source gets an interval with one integer per block. The
    first `2 ** bits` points cover each integer once, so every block is scheduled exactly once.
    """
    bits = max(1, n_slots.bit_length())
    bit_reversed = sum(_get_bit("id", n) * (1 << (bits - 1 - n)) for n in range(bits))
    points = (
        sources.sparkSession.range(1 << bits)
        .select(bit_reversed.alias("point"))
        .where(F.col("point") < n_slots)
        .withColumn("cell", F.expr(f"point div {_POINTS_PER_CELL}"))
    )
    cells_expr = (
        f"sequence(low div {_POINTS_PER_CELL}, (high - 1) div {_POINTS_PER_CELL})"
    )
    intervals = (
        sources.where("n_blocks > 0")
        .selectExpr("key", "offset AS low", "offset + n_blocks AS high")
        .withColumn("cell", F.explode(F.expr(cells_expr)))
    )
    return (
        points.join(intervals, "cell")
        .where("low <= point AND point < high")
        .select(
            _count_earlier_points(F.lit(0), F.lit(n_slots), bits).alias("slot"),
            "key",
            _count_earlier_points(F.col("low"), F.col("high"), bits).alias("block"),
        )
    )


def _count_earlier_points(low: Column, high: Column, bits: int) -> Column:
    """Count the points in [`low`, `high`) that precede `point` in the sequence.

    A point comes earlier if it has a 0 at the lowest bit where the two differ. For each such bit,
    those points are evenly spaced, so they can be counted by division.
    """

    def count_differing_at(n: int) -> Column:
        low_bits = F.col("point").bitwiseAND((1 << n) - 1)
        return F.shiftright(low_bits - low, n + 1) - F.shiftright(
            low_bits - high, n + 1
        )

    return sum(_get_bit("point", n) * count_differing_at(n) for n in range(bits))


def _get_bit(column: str, n: int) -> Column:
    return F.shiftright(column, n).bitwiseAND(1)


def _with_offsets(
    df: DataFrame, keys: list[str], tiebreak_col: str, value_col: str, n_rows: int
) -> DataFrame:
    """Add `offset`, the exclusive prefix sum of `value_col` within `keys`, ordered by `order`.

    `order` is a hash whose leading bits split each key into evenly sized buckets. Both the rows
    per bucket and the buckets per key are then about the square root of `n_rows`.
    """
    df = df.withColumn("bucket", F.shiftright("order", 63 - n_rows.bit_length() // 2))
    bucket_keys = [*keys, "bucket"]
    window = Window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    bucket_cumsum = F.sum("total").over(window.partitionBy(*keys).orderBy("bucket"))
    row_cumsum = F.sum(value_col).over(
        window.partitionBy(*bucket_keys).orderBy("order", tiebreak_col)
    )
    bucket_offsets = (
        df.groupBy(*bucket_keys)
        .agg(F.sum(value_col).alias("total"))
        .select(*bucket_keys, (bucket_cumsum - F.col("total")).alias("offset"))
    )
    return (
        df.join(bucket_offsets, bucket_keys)
        .withColumn("offset", F.col("offset") + row_cumsum - F.col(value_col))
        .drop("bucket", "order")
    )
