"""Shared helpers of the text operators: reading tables and adding columns computed in Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from eventide import session

#: Rows per Arrow batch: long documents must fit in a Python worker's memory together.
ROWS_PER_BATCH = 500

#: Most rows of a few short columns that are broadcast.
BROADCAST_ROWS = 200_000

#: Text that one call of a batch function gets, in bytes (a longer single text comes alone).
BYTES_PER_CALL = 4_000_000


def prepare(spark: SparkSession) -> None:
    """Session settings for text jobs: the library's own, and Arrow batches small enough for long texts."""
    session.configure(spark)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", ROWS_PER_BATCH)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written once as a Parquet table in the shared work folder and read back: later steps read
    the table instead of computing the rows again, also after an executor is lost."""
    path = session.new_work_folder(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def join_checked(df: DataFrame, other: DataFrame, keys: list[str], how: str) -> DataFrame:
    """Join with a stored table that is usually small: broadcast up to BROADCAST_ROWS rows, which spares
    ``df`` a shuffle, and shuffled beyond that."""
    return df.join(F.broadcast(other) if other.count() <= BROADCAST_ROWS else other, keys, how)


def slices(batch: pa.RecordBatch, column: int) -> Iterator[pa.RecordBatch]:
    """Cut a batch into pieces of at most BYTES_PER_CALL bytes of the given column (four for an array's
    element), or single rows."""
    values = batch.column(column)
    lists = pa.types.is_list(values.type)
    sizes = pc.multiply(pc.list_value_length(values), 4) if lists else pc.binary_length(values)
    total, begin = 0, 0
    for row, size in enumerate(sizes.fill_null(0).to_pylist()):
        if row > begin and total + size > BYTES_PER_CALL:
            yield batch.slice(begin, row - begin)
            begin, total = row, 0
        total += size
    if begin < batch.num_rows:
        yield batch.slice(begin)


def with_columns(
    df: DataFrame, source: str, new: str, make: Callable[[], Callable[[pa.Array], list[pa.Array]]]
) -> DataFrame:
    """Add columns computed from a text or array column, in Arrow batches.

    ``new`` is the DDL of the added columns. ``make`` runs once per task and returns the function that
    turns an Arrow array of ``source`` into one Arrow array per added column. Input columns of the same
    name as an added one are replaced.
    """
    added = StructType.fromDDL(new)
    names = {f.name.lower() for f in added}
    kept = [f.name for f in df.schema if f.name.lower() not in names or f.name == source]
    passed = [i for i, c in enumerate(kept) if c.lower() not in names]
    schema = StructType([df.schema[kept[i]] for i in passed] + added.fields)
    position = kept.index(source)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute = make()
        for batch in batches:
            for part in slices(batch, position):
                columns = [part.column(i) for i in passed] + compute(part.column(position))
                yield pa.RecordBatch.from_arrays(columns, [f.name for f in schema])

    return df.select([f"`{c}`" for c in kept]).mapInArrow(run, schema)


def with_text_columns(
    df: DataFrame, text_col: str, new: str, make: Callable[[], Callable[[list[str | None]], list[pa.Array]]]
) -> DataFrame:
    """:func:`with_columns` for a function of a list of texts, None where null."""

    def of_list():
        compute = make()
        return lambda values: compute(values.to_pylist())

    return with_columns(df, text_col, new, of_list)
