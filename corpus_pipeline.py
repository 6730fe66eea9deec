"""Convert raw documents to token ids: filter, deduplicate, pseudonymise, mix and tokenize.

Each stage takes `(spark, docs, sf_dir)`, where `sf_dir` is the corpus directory, and processes the
full output of the previous stage. All but the last return the columns of `documents` and pass
through any extra columns, regardless of name. All columns are nullable, text is never truncated,
and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linklake.common.scratch import materialize
from linklake.llm import jobs
from linklake.llm.batches import unused_column_name
from linklake.llm.bpe import round_trip
from linklake.llm.pii import replace_pii
from linklake.llm.simhash import drop_near_duplicates


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop blank and low-quality documents using a classifier trained on the corpus's labels."""
    return jobs.train_quality_classifier(spark, sf_dir).keep_good(docs)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop exact duplicates, near duplicates and repeated rows, keeping each group's lowest id."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def pseudonymise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII and secrets with surrogates, leaving rows without matches unchanged."""
    spans_col = unused_column_name(docs, "replacements")
    replaced_df = replace_pii(docs, jobs.get_surrogate_secret(spark), spans_col)
    n_chars = F.when(F.size(spans_col) > 0, F.length("text")).otherwise(
        F.col("n_chars")
    )
    return replaced_df.withColumn("n_chars", n_chars).drop(spans_col)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document zero, one or two times to match the target source weights.

    Documents with no words or no id are dropped.
    """
    return jobs.build_training_mix(docs).apply(docs)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's token ids (none for null text) and the SHA-256 of the decoded text."""
    return round_trip(docs, jobs.load_word_tokenizer()).select(
        "doc_id",
        "source",
        "n_tokens",
        "token_ids",
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


STAGES = [
    ("quality", keep_good),
    ("near_duplicates", keep_one_of_each_group),
    ("pii", pseudonymise),
    ("mix", mix_sources),
    ("bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing intermediate results as Parquet."""
    docs = jobs.read_corpus(spark, sf_dir)
    *upstream_stages, final_stage = (stage for _, stage in STAGES)
    for stage in upstream_stages:
        docs = materialize(stage(spark, docs, sf_dir))
    return final_stage(spark, docs, sf_dir)
