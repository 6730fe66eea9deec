"""Predict whether a link points to a ZIP archive using only its label and URL."""

from dataclasses import dataclass
from typing import Self

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linklake.common.scratch import checkpoint
from linklake.common.storage import build_uri
from linklake.functions.urls import ascii_lower
from linklake.sources.web import WebSource

_NUM_FEATURES = 1 << 12
# One synthetic example per class acts as a prior, so training works even if a class is missing.
_PRIOR_EXAMPLES_SQL = """
    VALUES ('a.zip', 'http://h/a.zip', true), ('a', 'http://h/a.htm', false)
    AS prior (name, url, is_archive)
"""


def build_labelled_links(link_feed: DataFrame, web: WebSource) -> DataFrame:
    """Return each reachable (`name`, `url`) pair with `first_seen` and an `is_archive` label."""
    first_seen = F.min("scraped_at").alias("first_seen")
    pairs = checkpoint(link_feed.groupBy("name", "url").agg(first_seen))
    reachable = web.measure(pairs).where(F.col("error").isNull())
    return checkpoint(reachable.select(*pairs.columns, "is_archive"))


@dataclass(frozen=True)
class ArchiveLinkModel:
    """Logistic regression on hashed link features, such as the name and URL file extensions."""

    pipeline: PipelineModel

    @classmethod
    def train(cls, links: DataFrame, path: str) -> Self:
        """Train on rows with `name`, `url` and `is_archive`, and save to a new `path`.

        Links with identical features and labels are aggregated into one weighted example to keep
        solver iterations cheap.
        """
        examples = checkpoint(
            links.select("name", "url", "is_archive")
            .union(links.sparkSession.sql(_PRIOR_EXAMPLES_SQL))
            .groupBy(
                _link_features(), F.col("is_archive").cast("double").alias("label")
            )
            .count()
        )
        stages = [
            HashingTF(
                inputCol="traits",
                outputCol="features",
                numFeatures=_NUM_FEATURES,
                binary=True,
            ),
            LogisticRegression(weightCol="count", regParam=0.01, maxIter=30, tol=1e-3),
        ]
        Pipeline(stages=stages).fit(examples).save(build_uri(path))
        # Reload: a newly fitted model references its session, which can break task serialization.
        return cls.load(path)

    @classmethod
    def load(cls, path: str) -> Self:
        """Load a model saved by `train`."""
        return cls(PipelineModel.load(build_uri(path)))

    def score(self, links: DataFrame) -> DataFrame:
        """Add `p_archive`, the predicted probability that the link points to an archive."""
        scored = self.pipeline.transform(links.select("*", _link_features()))
        return scored.select(
            *links.columns, vector_to_array("probability")[1].alias("p_archive")
        )


def _link_features() -> Column:
    name = ascii_lower(F.col("name"))
    url = ascii_lower(F.col("url"))
    ext_regex = r"\.([a-z][a-z0-9]{0,4})\s*(?:[?#]|\z)"
    name_ext = F.regexp_extract(name, ext_regex, 1)
    url_ext = F.regexp_extract(url, ext_regex, 1)
    return F.array(
        F.concat(F.lit("name."), name_ext),
        F.concat(F.lit("url."), url_ext),
        F.concat_ws(".", F.lit("both"), name_ext, url_ext),
        F.when(name.contains(".zip") | url.contains(".zip"), "zip").otherwise("no zip"),
        F.when(url.contains("?"), "query").otherwise("no query"),
        F.when(name.rlike("[0-9]"), "digits").otherwise("no digits"),
    ).alias("traits")
