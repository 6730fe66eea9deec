"""Report the records that would change if the lake's archives were refreshed from source."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linklake.common.joins import lookup_content
from linklake.common.scratch import materialize
from linklake.functions.content import sha256
from linklake.operators.archives import read_member_records
from linklake.operators.ledger import get_published_keys
from linklake.sources.web import RecordedWeb


def archive_revisions(
    ledger: DataFrame, objects: DataFrame, web: RecordedWeb
) -> DataFrame:
    """Return each `record` whose count differs between a stored archive and its current source.

    Records are the lines of an archive's `.csv` members, regardless of member or line position.
    Versions are first compared by digest, so only changed archives are transferred and extracted.
    """
    stored_digests = objects.select(
        "lake_path", sha256(F.col("content")).alias("old_sha256")
    )
    published = materialize(
        get_published_keys(ledger, "url").join(stored_digests, "lake_path")
    )
    changed = (
        web.measure(published).where("sha256 != old_sha256").select("lake_path", "url")
    )
    changed = materialize(changed)

    def records(contents: DataFrame, join_key: str, is_new: bool) -> DataFrame:
        archives = lookup_content(
            changed, contents.toDF(join_key, "content"), join_key, "inner"
        )
        member_records = read_member_records(archives, "lake_path", ".csv")
        return member_records.withColumn("is_new", F.lit(is_new))

    old_records = records(
        objects.select("lake_path", "content"), "lake_path", is_new=False
    )
    new_records = records(web.responses.select("url", "body"), "url", is_new=True)
    return (
        old_records.union(new_records)
        .groupBy("lake_path", "record")
        .agg(
            F.count_if(~F.col("is_new")).alias("n_old"),
            F.count_if("is_new").alias("n_new"),
        )
        .where("n_old != n_new")
    )
