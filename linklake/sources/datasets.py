"""Read and write datasets: folders with a `<table>.parquet` per `schemas.TABLE_SCHEMAS` entry."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from linklake.schemas import TABLE_SCHEMAS


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read one table of a dataset with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[table]).parquet(
        f"{data_dir}/{table}.parquet"
    )


def read_tables(spark: SparkSession, data_dir: str, *tables: str) -> list[DataFrame]:
    """Read several tables of a dataset, in the order given."""
    return [read_table(spark, data_dir, table) for table in tables]


def write_table(df: DataFrame, data_dir: str, table: str, append: bool = False) -> None:
    """Write a table with its declared schema. Fails if it exists, unless `append` is set."""
    conformed_df = df.to(StructType.fromDDL(TABLE_SCHEMAS[table]))
    conformed_df.write.parquet(
        f"{data_dir}/{table}.parquet", mode="append" if append else "error"
    )
