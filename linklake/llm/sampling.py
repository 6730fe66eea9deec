"""Deterministic, size-bounded sampling for fitting models and indexes."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linklake.common.scratch import materialize_counted


def draw(key: str | Column, salt: str) -> Column:
    """Return a pseudorandom number in [0, 1) that depends only on the key and the salt."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(salt), key), 11) / 2**53


def bounded_sample(
    df: DataFrame, key: str, n_rows: int, max_rows: int, salt: str
) -> DataFrame:
    """Sample at most `max_rows` of the `n_rows` rows by hashing their unique `key`."""
    if n_rows <= max_rows:
        return df
    # Pre-filter, or every task would send `max_rows` rows to the single task that sorts them.
    candidates = df.where(draw(key, salt) < (1.1 * max_rows + 100) / n_rows)
    return candidates.orderBy(draw(key, salt), key).limit(max_rows)


def is_in_fold(fold: int, n_folds: int) -> Column:
    """Check whether the CRC-32 of the `doc_id` string modulo `n_folds` is `fold`. False if null."""
    remainder = F.crc32(F.col("doc_id").cast("string").cast("binary")) % n_folds
    return remainder.eqNullSafe(fold)


def sample_labelled_examples(
    docs: DataFrame, labels: DataFrame, features: Column, max_examples: int
) -> DataFrame:
    """Return `features`, `label`, `weight` and `order` for up to `max_examples` labelled documents.

    `labels` has `doc_id` and `label` columns. Labels other than 0 and 1 are ignored, as are
    documents with conflicting labels. The sample is stratified: each class gets half of the quota
    so that a minority class is well represented, and `weight` restores the true class proportions.
    `order` is a pseudorandom sort key that depends only on the text. Examples are deduplicated by
    `doc_id`. The sampled IDs are broadcast to avoid shuffling the text.
    """
    valid_labels, totals = materialize_counted(
        labels.where(F.col("label").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.avg("label").alias("label"))
        .where(F.col("label").isin(0, 1))
        .join(docs.select("doc_id").distinct(), "doc_id", "left_semi"),
        n_positive=F.count_if(F.col("label") == 1),
    )
    max_per_class = max_examples // 2

    def sample_class(label: int, class_size: int) -> DataFrame:
        class_rows = valid_labels.where(F.col("label") == label)
        sampled = bounded_sample(
            class_rows, "doc_id", class_size, max_per_class, "example"
        )
        return sampled.withColumn("weight", F.lit(max(1.0, class_size / max_per_class)))

    n_positive = totals["n_positive"]
    sampled = sample_class(0, totals["n_rows"] - n_positive).union(
        sample_class(1, n_positive)
    )
    return (
        docs.select("doc_id", "text")
        .join(F.broadcast(sampled), "doc_id")
        .withColumns({"order": draw("text", "order"), "features": features})
        .groupBy("doc_id", "label", "weight")
        .agg(F.min(F.struct("order", "features")).alias("example"))
        .select("example.*", "label", "weight")
    )
