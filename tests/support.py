"""Helpers for building small tables and comparing results."""

import hashlib
import io
import zipfile
from collections import Counter
from collections.abc import Iterable
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linklake import schemas
from linklake.common.storage import resolve

T0 = datetime(2024, 1, 1)

# Make Spark join, salt and partition small test tables the same way as large ones.
LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "binary": pa.binary(),
    "boolean": pa.bool_(),
    "int": pa.int32(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
}


def make_arrow_table(rows: Iterable[tuple], schema: str) -> pa.Table:
    fields = {
        name: _ARROW_TYPES[dtype] for name, dtype in map(str.split, schema.split(","))
    }
    records = [dict(zip(fields, row, strict=True)) for row in rows]
    return pa.Table.from_pylist(records, pa.schema(fields))


def make_df(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def write_dataset(folder: Path, **tables: Iterable[tuple]) -> str:
    """Write every dataset table as Parquet. Omitted tables are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, schema in schemas.TABLE_SCHEMAS.items():
        pq.write_table(
            make_arrow_table(tables.get(name, []), schema), folder / f"{name}.parquet"
        )
    return str(folder)


def read_table_rows(data_dir: str, table: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def run_sql(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Run a query against a dataset in DuckDB and return the column names and rows."""
    with duckdb.connect() as conn:
        for table in schemas.TABLE_SCHEMAS:
            conn.execute(f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'")
        result = conn.execute(sql)
        return [column[0] for column in result.description], result.fetchall()


def collect_rows(df: DataFrame, *columns: str) -> list[tuple]:
    table = (df.select(*columns) if columns else df).toArrow()
    return list(zip(*(column.to_pylist() for column in table.columns), strict=True))


def row_multiset(rows: Iterable[tuple]) -> Counter:
    """Return rows as a multiset, rounding floats to tolerate differences between engines."""
    return Counter(
        tuple(f"{v:.9g}" if isinstance(v, float) else v for v in row) for row in rows
    )


def assert_rows(df: DataFrame, expected: Iterable[tuple]) -> None:
    assert row_multiset(collect_rows(df)) == row_multiset(expected)


def assert_matches_sql(df: DataFrame, data_dir: str, sql: str) -> None:
    columns, rows = run_sql(data_dir, sql)
    assert df.columns == columns
    assert_rows(df, rows)


def make_session(spark: SparkSession, conf: dict[str, str]) -> SparkSession:
    session = spark.newSession()
    for key, value in conf.items():
        session.conf.set(key, value)
    return session


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as printed by `explain("formatted")`."""
    return df.sparkSession.sql("EXPLAIN FORMATTED SELECT * FROM {df}", df=df).first()[0]


def max_partition_fraction(df: DataFrame) -> float:
    """Return the fraction of rows in the largest partition."""
    sizes = Counter(collect_rows(df.select(F.spark_partition_id())))
    return max(sizes.values()) / sizes.total()


def local_path(location: str | Path) -> Path:
    return Path(resolve(str(location))[1])


def read_files(root: str | Path) -> dict[str, bytes]:
    """Return the contents of every file under `root`, keyed by relative path."""
    folder = local_path(root)
    return {
        str(p.relative_to(folder)): p.read_bytes()
        for p in folder.rglob("*")
        if p.is_file()
    }


def digest(content: bytes) -> str:
    return hashlib.sha256(content).hexdigest()


def zip_bytes(
    *members: tuple[str, bytes], compression: int = zipfile.ZIP_STORED
) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for name, content in members:
            archive.writestr(zipfile.ZipInfo(name), content, compression)
    return buffer.getvalue()


def make_ledger_row(
    row_id: int, name: str, status: str | None = "staged", **overrides
) -> tuple:
    """Build a ledger row, using defaults for unspecified columns."""
    defaults = {
        "url": f"http://h/{name}",
        "download_date": T0,
        "status": status,
        "staging_path": f"staging/{name}",
        "lake_path": f"raw/{name}" if status == "uploaded" else None,
    }
    return row_id, name, *(defaults | overrides).values()


def make_response(
    url: str, body: bytes | None, status: int | None = 200, **overrides
) -> tuple:
    """Build a recorded HTTP response row, using defaults for unspecified columns."""
    defaults = {"content_type": None, "body": body, "error": None, "moved_to": None}
    return url, status, *(defaults | overrides).values()
