"""Row-wise helpers that the text operators share."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from crawlcat.session import scratch_path
from crawlcat.sources.tables import read_table, spread


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents table, spread over all task slots when it is one thin file."""
    return spread(read_table(spark, data_dir, "documents"), key="doc_id")


def schema_of(spark: SparkSession, ddl: str) -> StructType:
    """A DDL schema string as a StructType."""
    return spark.createDataFrame([], ddl).schema


def map_rows(
    df: DataFrame, schema: str | StructType, start: Callable[[], Callable[..., Iterable[tuple]]]
) -> DataFrame:
    """Apply a Python function to each row, in Arrow batches.

    ``start`` runs once in each task and returns the row function, so models
    are loaded once.  That function takes the row's columns in order and
    yields tuples that fit ``schema``.  Output leaves in small batches, so a
    task holds one input batch and a bounded piece of output.
    """
    fields = schema_of(df.sparkSession, schema) if isinstance(schema, str) else schema
    arrow = to_arrow_schema(fields)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        each = start()
        out: list[tuple] = []
        for batch in batches:
            for part in slices(batch):
                for row in zip(*(column.to_pylist() for column in part.columns)):
                    out.extend(each(*row))
                    if len(out) >= 1000:
                        yield to_batch(out, arrow)
                        out = []
        if out:
            yield to_batch(out, arrow)

    return df.mapInArrow(run, fields)


def slices(batch: pa.RecordBatch, rows: int = 250) -> Iterator[pa.RecordBatch]:
    """A batch in small pieces, so few of its texts are Python objects at a time."""
    return (batch.slice(at, rows) for at in range(0, batch.num_rows, rows))


def to_batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    """Row tuples as one Arrow batch."""
    columns = zip(*rows) if rows else [()] * len(schema)
    return pa.RecordBatch.from_arrays(
        [pa.array(values, type=field.type) for values, field in zip(columns, schema)],
        schema=schema,
    )


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared work folder and read it back.

    Later plans then start from files: nothing is computed twice, sizes are known
    to the optimizer, and joins may split skewed keys, which they can't where rows
    still stand in an earlier aggregate's partitions.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
