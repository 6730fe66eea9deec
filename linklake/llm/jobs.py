"""Jobs that run each operator on a corpus.

A corpus is a folder with `documents`, `labels`, `embeddings` and `pages` tables. Each job takes
`(spark, data_dir)`, reads full tables and returns a DataFrame.
"""

import logging
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linklake.common.joins import lookup
from linklake.common.scratch import materialize, new_scratch_path
from linklake.llm.bpe import Tokenizer, round_trip
from linklake.llm.fingerprints import with_fingerprints
from linklake.llm.licenses import scan_licenses
from linklake.llm.mixing import MixturePlan, assign_cyclic_weights
from linklake.llm.neighbours import PermutationIndex
from linklake.llm.pii import replace_pii
from linklake.llm.quality import QualityClassifier
from linklake.llm.sampling import is_in_fold
from linklake.llm.simhash import find_near_duplicate_groups
from linklake.llm.toxicity import ToxicityClassifier
from linklake.llm.warc import WarcArchive

log = logging.getLogger(__name__)

SECRET_CONFIG_KEY = "spark.linklake.surrogateSecret"

# Literal phrases that the license report counts at every occurrence, even inside a longer name.
_BASE_PHRASES = ("mit license", "apache license", "general public license")
# (fold, number of folds) of the labels held out to evaluate each classifier.
_QUALITY_HELD_OUT = (0, 5)
_TOXICITY_HELD_OUT = (2, 4)


def read_corpus(
    spark: SparkSession, data_dir: str, table: str = "documents"
) -> DataFrame:
    """Read one corpus table with all of its columns."""
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def load_word_tokenizer(tokenizer_dir: str | None = None) -> Tokenizer:
    """Load the BPE tokenizer with end-of-word markers. The folder defaults to `$TOKENIZER_DIR`."""
    return Tokenizer.load(
        f"{tokenizer_dir or os.environ['TOKENIZER_DIR']}/word_bpe_49k.json"
    )


def train_quality_classifier(spark: SparkSession, data_dir: str) -> QualityClassifier:
    """Fit a quality classifier on the corpus, holding out one fifth of the labels."""
    labels = _training_labels(
        spark, data_dir, "quality", is_in_fold(*_QUALITY_HELD_OUT)
    )
    return QualityClassifier.fit(read_corpus(spark, data_dir), labels)


def build_training_mix(docs: DataFrame) -> MixturePlan:
    """Plan a mix of 150% of the corpus, with cyclic source weights 3, 1, 2 and at most 2 epochs."""
    return MixturePlan.plan(
        docs, assign_cyclic_weights(docs, (3, 1, 2)), budget=1.5, max_epochs=2
    )


def get_surrogate_secret(spark: SparkSession) -> bytes:
    """Return the key for generating surrogates, from `SECRET_CONFIG_KEY` in the session config.

    The default key is for testing only: it is public, so anyone can use it to verify a guess at an
    original value.
    """
    if not (secret := spark.conf.get(SECRET_CONFIG_KEY, None)):
        log.warning(
            "%s is not set, so surrogates are drawn with a public key.",
            SECRET_CONFIG_KEY,
        )
    return (secret or "linklake trial").encode()


def token_digests(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode every document, and return its token count and digests of both outputs."""
    docs = read_corpus(spark, data_dir)
    tokenizer = load_word_tokenizer(tokenizer_dir)
    return round_trip(docs, tokenizer, packed=True).select(
        "doc_id",
        "n_tokens",
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 neighbours of every 20th embedding by inner product, excluding itself."""
    vectors = read_corpus(spark, data_dir, "embeddings")
    queries = vectors.where("vec_id % 20 = 0")
    index = PermutationIndex.build(vectors)
    return index.search(queries, 20, index.tune(queries, 20))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan the training mix and return the number of words sampled from each document."""
    return build_training_mix(read_corpus(spark, data_dir)).report()


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's licenses and the word positions of the three most common licenses."""
    base_matches = F.filter(
        "detections", lambda detection: detection["rule"].isin(*_BASE_PHRASES)
    )

    def format_labels(labels: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(labels)), ",")

    return scan_licenses(read_corpus(spark, data_dir)).select(
        "doc_id",
        "n_words",
        F.size(base_matches).cast("bigint").alias("n_base"),
        F.array_min(base_matches["start"]).alias("first_word"),
        F.array_max(base_matches["start"]).alias("last_word"),
        format_labels(base_matches["label"]).alias("base_labels"),
        format_labels(F.concat(base_matches["label"], "licenses")).alias("labels"),
        "score",
    )


def warc_round_trip(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Write all pages to a WARC archive, read each back by URL and return its record metadata.

    The archive is written to the new folder `root`, or to shared scratch storage by default.
    """
    pages = read_corpus(spark, data_dir, "pages")
    archive = WarcArchive.write(pages, root or new_scratch_path(spark, "warc"))
    records = materialize(
        archive.records(archive.index.find(pages)).selectExpr(
            "page_id",
            "length(payload) AS n_bytes",
            "payload_digest",
            "record_type",
            "coalesce(refers_to, record_id) AS response",
        )
    )
    responses = records.where("record_type = 'response'").selectExpr(
        "response", "page_id AS response_page_id", "bigint(n_bytes) AS payload_bytes"
    )
    return lookup(records, responses, "response").selectExpr(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "if(record_type = 'revisit', response_page_id, NULL) AS refers_to",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for quality, and flag those whose labels were held out."""
    scored = train_quality_classifier(spark, data_dir).classify(
        read_corpus(spark, data_dir)
    )
    return _score_report(scored, is_in_fold(*_QUALITY_HELD_OUT))


def weighted_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's weighted MinHash fingerprint for estimating pairwise similarity."""
    return with_fingerprints(read_corpus(spark, data_dir)).select(
        "doc_id", "fingerprint"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity, and flag those whose labels were held out."""
    docs = read_corpus(spark, data_dir)
    held_out = is_in_fold(*_TOXICITY_HELD_OUT)
    classifier = ToxicityClassifier.fit(
        docs, _training_labels(spark, data_dir, "toxic", held_out)
    )
    return _score_report(classifier.classify(docs), held_out)


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the minimum ID in its near-duplicate group."""
    return find_near_duplicate_groups(read_corpus(spark, data_dir))


def pseudonymised_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text with PII replaced by surrogates, plus the replacement spans."""
    replaced = replace_pii(read_corpus(spark, data_dir), get_surrogate_secret(spark))
    n_entities = F.size("replacements").cast("bigint").alias("n_entities")
    return replaced.select("doc_id", "text", n_entities, "replacements")


def _training_labels(
    spark: SparkSession, data_dir: str, label_col: str, held_out: Column
) -> DataFrame:
    labels = read_corpus(spark, data_dir, "labels")
    return labels.where(~held_out).select("doc_id", F.col(label_col).alias("label"))


def _score_report(scored: DataFrame, held_out: Column) -> DataFrame:
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")
