"""Helpers for processing rows in Arrow batches on the executors."""

from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager
from itertools import chain, starmap

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

RowHandler = Callable[..., tuple]


def map_rows(
    df: DataFrame,
    input_cols: Sequence[str],
    output_ddl: str,
    open_handler: Callable[[], AbstractContextManager[RowHandler]],
    *,
    drop: Sequence[str] = (),
    threads: int = 1,
    lane: str | None = None,
    batch_rows: int = 4096,
) -> DataFrame:
    """Add the columns declared in `output_ddl`, computed from each row's `input_cols`.

    Each task enters `open_handler()` once and calls the handler with each row's input values, using
    `threads` threads. Within a task, rows with the same value in the `lane` column are processed
    sequentially. All columns except `lane` and those in `drop` pass through as Arrow arrays.
    """
    passthrough_fields = [
        field for field in df.schema if field.name not in (*drop, lane)
    ]
    output_schema = StructType.fromDDL(output_ddl)
    output_arrow_schema = to_arrow_schema(output_schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        with open_handler() as handler, ThreadPoolExecutor(threads) as pool:
            for batch in _slice_batches(batches, batch_rows):
                row_args = list(zip(*(batch[name].to_pylist() for name in input_cols)))
                if threads == 1:
                    results = starmap(handler, row_args)
                else:
                    group_keys = (
                        batch[lane].to_pylist() if lane else range(batch.num_rows)
                    )
                    results = _process_groups_concurrently(
                        pool, handler, row_args, group_keys
                    )
                output_batch = batch.select(
                    [field.name for field in passthrough_fields]
                )
                for field, values in zip(
                    output_arrow_schema, zip(*results), strict=True
                ):
                    output_batch = output_batch.append_column(
                        field, pa.array(values, field.type)
                    )
                yield output_batch

    return df.mapInArrow(
        process_partition, StructType(passthrough_fields + output_schema.fields)
    )


def rebatch(batches: Iterator[pa.RecordBatch], n_rows: int) -> Iterator[pa.Table]:
    """Regroup record batches into tables of `n_rows` rows each; the last may have fewer."""
    buffer: list[pa.RecordBatch] = []
    for batch in batches:
        table = pa.Table.from_batches([*buffer, batch])
        while table.num_rows >= n_rows:
            yield table.slice(0, n_rows)
            table = table.slice(n_rows)
        buffer = table.to_batches() if table.num_rows else []
    if buffer:
        yield pa.Table.from_batches(buffer)


def force_evaluation(df: DataFrame) -> None:
    """Fully evaluate `df` and discard the output."""
    df.write.format("noop").mode("append").save()


def _slice_batches(
    batches: Iterator[pa.RecordBatch], max_rows: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, max_rows):
            yield batch.slice(start, max_rows)


def _process_groups_concurrently(
    pool: ThreadPoolExecutor,
    handler: RowHandler,
    row_args: list[tuple],
    group_keys: Iterable,
) -> list[tuple]:
    """Return each row's result in input order. Each group runs sequentially on one thread."""
    indexes_by_group = defaultdict(list)
    for index, group_key in enumerate(group_keys):
        indexes_by_group[group_key].append(index)

    def process_group(indexes: list[int]) -> list[tuple[int, tuple]]:
        return [(index, handler(*row_args[index])) for index in indexes]

    results = dict(
        chain.from_iterable(pool.map(process_group, indexes_by_group.values()))
    )
    return [results[index] for index in range(len(row_args))]
