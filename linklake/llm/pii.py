"""Replace PII and secrets with surrogates, keeping the text natural and coherent.

Each entity maps to one synthetic value of the same kind, format, script and gender, generated from
a secret key. Surrogates are unique across the corpus and never collide with a real entity. Only
documents with a detected entity are materialized and shuffled; the rest pass through unchanged.
The tables in the shared scratch folder contain real values, so protect it like the input.
"""

from functools import partial, reduce
from itertools import count

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linklake.common.joins import anti_join, lookup
from linklake.common.scratch import materialize, materialize_counted
from linklake.llm.batches import (
    as_objects,
    apply_sliced_udf,
    unused_column_name,
    to_valid_utf8,
)
from linklake.llm.entities import find_entities
from linklake.llm.surrogates import generate_surrogate, match_mention_format

_SPANS_SCHEMA = "array<struct<start int, end int, kind string>>"
_SPAN_ARROW_TYPE = pa.struct({"start": "int32", "end": "int32", "kind": "string"})


def replace_pii(
    docs: DataFrame, secret: bytes, spans_col: str = "replacements"
) -> DataFrame:
    """Replace every entity detected in the full `text` of each row with its surrogate.

    Adds or overwrites `spans_col` with each surrogate's `kind` and its [`start`, `end`) code point
    offsets in the new text. Texts with no entities, including null and empty ones, are unchanged.
    No id column is required, and duplicate rows are preserved. The result is deterministic for a
    given corpus and `secret`. Other columns pass through regardless of their names, and empty
    input produces empty output.
    """
    mentions_col, row_id_col, edits_col = (
        unused_column_name(docs, name) for name in ("finds", "row", "edits")
    )
    docs = docs.withColumn("text", F.col("text").cast("string"))
    docs_with_pii = materialize(
        docs.withColumn(mentions_col, find_entities())
        .where(F.size(mentions_col) > 0)
        .withColumn(row_id_col, F.monotonically_increasing_id())
    )
    mentions = docs_with_pii.select(row_id_col, F.inline(mentions_col))
    edit = F.struct("start", "end", "kind", "surrogate")
    edits_by_row = (
        lookup(mentions, build_surrogate_table(mentions, secret), "entity", "inner")
        .groupBy(row_id_col)
        .agg(F.sort_array(F.collect_list(edit)).alias(edits_col))
    )
    udf_input = F.struct(to_valid_utf8().alias("text"), F.col(edits_col).alias("edits"))
    rewritten = (
        docs_with_pii.join(edits_by_row, row_id_col)
        .withColumn(
            edits_col,
            apply_sliced_udf(
                _apply_edits_batch, f"text string, spans {_SPANS_SCHEMA}", udf_input
            ),
        )
        .withColumns(
            {"text": F.col(edits_col)["text"], spans_col: F.col(edits_col)["spans"]}
        )
        .drop(mentions_col, row_id_col, edits_col)
    )
    docs_without_pii = docs.where(F.size(find_entities()) == 0)
    return docs_without_pii.withColumn(
        spans_col, F.array().cast(_SPANS_SCHEMA)
    ).unionByName(rewritten)


def build_surrogate_table(mentions: DataFrame, secret: bytes) -> DataFrame:
    """Assign a unique `surrogate` to each `entity` in `mentions`, which must also have `kind`.

    Each attempt generates a candidate for every unassigned entity. A candidate is rejected if it
    is a real entity, is already assigned, or was also generated for an entity that sorts earlier.
    """
    # A name may be detected as several kinds. Gendered kinds sort first, so `min` prefers them.
    pending = materialize(mentions.groupBy("entity").agg(F.min("kind").alias("kind")))
    reserved = pending.select(F.col("entity").alias("surrogate"))
    assignments = []
    for attempt in count():
        generate = partial(
            _generate_surrogate_candidates, secret=secret, attempt=attempt
        )
        candidate = apply_sliced_udf(generate, "string", F.struct("entity", "kind"))
        candidates = materialize(pending.withColumn("surrogate", candidate))
        unique_candidates = candidates.groupBy("surrogate").agg(
            F.min("entity").alias("entity")
        )
        results, stats = materialize_counted(
            pending.join(
                anti_join(unique_candidates, reserved, "surrogate"), "entity", "left"
            ),
            n_settled=F.count("surrogate"),
        )
        assignments.append(
            results.where("surrogate IS NOT NULL").select("entity", "surrogate")
        )
        if stats["n_settled"] == stats["n_rows"]:
            return reduce(DataFrame.union, assignments)
        pending = results.where("surrogate IS NULL").drop("surrogate")
        reserved = reserved.union(assignments[-1].select("surrogate"))


def _generate_surrogate_candidates(
    entities: pa.StructArray, secret: bytes, attempt: int
) -> pa.Array:
    pairs = zip(
        as_objects(entities.field("kind")), as_objects(entities.field("entity"))
    )
    return pa.array(
        [generate_surrogate(secret, kind, entity, attempt) for kind, entity in pairs],
        pa.string(),
    )


def _apply_edits_batch(rows: pa.StructArray) -> pa.Array:
    rewritten = map(
        _apply_edits, as_objects(rows.field("text")), rows.field("edits").to_pylist()
    )
    return pa.array(
        rewritten, pa.struct({"text": "string", "spans": pa.list_(_SPAN_ARROW_TYPE)})
    )


def _apply_edits(text: str, edits: list[dict]) -> tuple[str, list[tuple]]:
    parts, spans, read_pos, write_pos = [], [], 0, 0
    for edit in edits:
        surrogate = match_mention_format(
            text[edit["start"] : edit["end"]], edit["kind"], edit["surrogate"]
        )
        start = write_pos + edit["start"] - read_pos
        parts += text[read_pos : edit["start"]], surrogate
        read_pos = edit["end"]
        write_pos = start + len(surrogate)
        spans.append((start, write_pos, edit["kind"]))
    return "".join([*parts, text[read_pos:]]), spans
