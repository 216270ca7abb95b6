"""Record sinks: persist any record table in a chosen format and folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

FORMATS = ("parquet", "json", "csv", "orc")
NESTED = (T.ArrayType, T.StructType, T.MapType)
# Quoted values keep white space, quotes and line breaks; NULL has its own mark beside empty text.
CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "nullValue": "\\N",
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def _flatten_for_csv(df: DataFrame) -> DataFrame:
    """CSV holds no nested values: arrays become JSON text."""
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, NESTED):
            cols.append(F.to_json(F.col(f.name)).alias(f.name))
        else:
            cols.append(F.col(f.name))
    return df.select(*cols)


def write_records(
    df: DataFrame, path: str, fmt: str = "parquet", mode: str = "errorifexists", partition_by: list[str] | None = None
) -> None:
    """Write ``df`` to ``path`` as ``fmt`` (parquet, json, csv or orc).

    By default an existing target is an error, so nothing the caller did not
    ask to replace is removed; pass ``mode="append"`` or ``"overwrite"`` to
    choose otherwise.
    """
    if fmt not in FORMATS:
        raise ValueError(f"unsupported format {fmt!r}; use one of {FORMATS}")
    out = _flatten_for_csv(df) if fmt == "csv" else df
    writer = out.write.mode(mode).format(fmt)
    if fmt == "csv":
        writer = writer.options(**CSV_OPTIONS, quoteAll="true")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)


def read_records(spark: SparkSession, path: str, schema: T.StructType, fmt: str = "parquet") -> DataFrame:
    """Read records written by :func:`write_records` back with their schema."""
    if fmt != "csv":
        return spark.read.schema(schema).format(fmt).load(path)
    texts = T.StructType([T.StructField(f.name, T.StringType() if isinstance(f.dataType, NESTED) else f.dataType) for f in schema])
    rows = spark.read.schema(texts).options(**CSV_OPTIONS, multiLine="true").csv(path)
    return rows.select(
        *[F.from_json(f.name, f.dataType).alias(f.name) if isinstance(f.dataType, NESTED) else F.col(f.name) for f in schema]
    )
