"""Base class for models persisted as a per-host table and a few constants."""

import json
from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from linklake.common.scratch import materialize
from linklake.common.storage import build_uri, read_bytes, write_bytes


@dataclass(frozen=True)
class TableModel:
    """A model whose table is joined rather than collected, so it scales to any number of hosts."""

    table: DataFrame
    constants: dict[str, float]

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load a model saved by `train`."""
        constants = json.loads(read_bytes(build_uri(path, "constants.json")))
        return cls(spark.read.parquet(build_uri(path, "table")), constants)

    @classmethod
    def _store(cls, table: DataFrame, constants: dict[str, float], path: str) -> Self:
        stored = materialize(table, build_uri(path, "table"))
        write_bytes(build_uri(path, "constants.json"), json.dumps(constants).encode())
        return cls(stored, constants)
