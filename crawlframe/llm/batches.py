"""Helpers shared by the operators: Arrow batches in bounded slices, and plain column choices."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crawlframe.session import ship_package

SLICE_ROWS = 512

ARROW_TYPES = {
    "binary": pa.binary(),
    "boolean": pa.bool_(),
    "double": pa.float64(),
    "int": pa.int32(),
    "long": pa.int64(),
    "string": pa.string(),
}


def slices(batches: Iterable[pa.RecordBatch], rows: int = SLICE_ROWS) -> Iterator[pa.RecordBatch]:
    """The batches in pieces of at most ``rows`` rows, so few texts are Python objects at once."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def map_slices(df: DataFrame, work: Callable[[pa.RecordBatch], dict], schema: str, rows: int = SLICE_ROWS) -> DataFrame:
    """Apply ``work`` to slices of ``df``; it returns the output columns by name as arrays or lists."""
    ship_package(df.sparkSession)
    fields = arrow_schema(schema)

    def run(batches):
        for piece in slices(batches, rows):
            out = work(piece)
            yield pa.RecordBatch.from_arrays([pa.array(out[f.name], type=f.type) for f in fields], schema=fields)

    return df.mapInArrow(run, schema)


def arrow_schema(ddl: str) -> pa.Schema:
    """The Arrow schema of a flat column list such as ``id long, words array<string>``."""
    return pa.schema([tuple_of(column) for column in ddl.split(", ")])


def tuple_of(column: str) -> tuple[str, pa.DataType]:
    name, kind = column.split(" ")
    inner = kind.removeprefix("array<").removesuffix(">")
    return name, ARROW_TYPES[kind] if inner == kind else pa.list_(ARROW_TYPES[inner])


def keyed_text(df: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Only the id and the text, under fixed names, whatever else the table holds."""
    return df.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
