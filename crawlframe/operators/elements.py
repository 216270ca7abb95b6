"""Generic element selection: stored HTML in, one row per matched item out.

This is the only place where Python touches page markup.  Each task parses
its pages once with :class:`~crawlframe.operators.dom.Document` and emits, for
every item, the candidate values of each requested field in document order.
Validation, picking and typing of those candidates happen afterwards as
native Spark expressions (see :mod:`crawlframe.functions.reduce`).
"""

from __future__ import annotations

from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.functions import udtf

from crawlframe.operators.dom import Document, follow
from crawlframe.session import ship_package


@dataclass(frozen=True)
class Field:
    """Candidates of one field: elements reached by ``path`` from the item.

    ``parts`` names what to read from each element: ``"text"`` for its
    descendant text, ``"tag"`` for its tag name, ``"@name"`` for an attribute
    (NULL when absent).
    """

    path: tuple
    parts: tuple[str, ...] = ("text",)


@dataclass(frozen=True)
class Selection:
    """Scope, item and field specification for :func:`select_elements`.

    ``scope`` is a path from the document whose first match bounds the
    search (empty: the whole document).  ``item`` is a path from the scope
    (empty: the scope itself is the single item).  ``fields`` maps output
    column names to :class:`Field` specs.  Items with no candidate for a
    field named in ``require`` are skipped and do not take a position.
    """

    fields: tuple[tuple[str, Field], ...]
    scope: tuple = ()
    item: tuple = ()
    require: tuple[str, ...] = ()


def part_name(part: str) -> str:
    return part[1:].replace("-", "_") if part.startswith("@") else part


def field_type(field: Field) -> T.DataType:
    return T.ArrayType(
        T.StructType([T.StructField(part_name(p), T.StringType()) for p in field.parts])
    )


def _items(doc: Document, sel: Selection) -> list[int]:
    if sel.scope:
        scope = follow(doc, [-1], sel.scope)[:1]
        if not scope:
            return []
    else:
        scope = [-1]
    if not sel.item:
        return scope
    return follow(doc, scope, sel.item)


def _read(doc: Document, i: int, parts: tuple[str, ...]) -> dict[str, str | None]:
    out: dict[str, str | None] = {}
    for p in parts:
        if p == "text":
            out["text"] = doc.text(i)
        elif p == "tag":
            out["tag"] = doc.tags[i]
        else:
            out[part_name(p)] = doc.attrs[i].get(p[1:])
    return out


def extract_items(html: str, sel: Selection) -> list[dict[str, list]]:
    """Per item of one page, the candidate values of every field."""
    doc = Document(html)
    rows = []
    for item in _items(doc, sel):
        row = {}
        for name, field in sel.fields:
            row[name] = [_read(doc, e, field.parts) for e in follow(doc, [item], field.path)]
        if all(row[name] for name in sel.require):
            rows.append(row)
    return rows


def select_elements(
    pages: DataFrame,
    selection: Selection,
    keep: tuple[str, ...] | list[str] = ("page_id", "url"),
    html_col: str = "html",
    pos_col: str = "pos",
    slice_rows: int = 256,
) -> DataFrame:
    """One row per matched item: ``keep`` columns, ``pos`` and one array per field.

    ``pos`` is the 0-based position of the item on its page.  Rows whose
    ``html`` is NULL produce nothing.  Select and filter the page table
    before calling this: column pruning and predicate pushdown cannot pass
    through the Python step.
    """
    keep = list(keep)
    src = pages.select(*keep, html_col)
    out_schema = T.StructType(
        [src.schema[k] for k in keep]
        + [T.StructField(pos_col, T.IntegerType(), False)]
        + [T.StructField(n, field_type(f)) for n, f in selection.fields]
    )
    arrow_types = {
        n: pa.list_(pa.struct([pa.field(part_name(p), pa.string()) for p in f.parts]))
        for n, f in selection.fields
    }
    n_keep = len(keep)
    names = [n for n, _ in selection.fields]

    def run(batches):
        for whole in batches:
            # Output goes out per slice of pages, bounding the Python worker's memory.
            for start in range(0, whole.num_rows, slice_rows):
                yield from parse_slice(whole.slice(start, slice_rows))

    def parse_slice(batch):
        htmls = batch.column(n_keep).to_pylist()
        take: list[int] = []
        pos: list[int] = []
        cols: dict[str, list] = {n: [] for n in names}
        for r, html in enumerate(htmls):
            if html is None:
                continue
            for k, item in enumerate(extract_items(html, selection)):
                take.append(r)
                pos.append(k)
                for n in names:
                    cols[n].append(item[n])
        idx = pa.array(take, type=pa.int64())
        arrays = [batch.column(c).take(idx) for c in range(n_keep)]
        arrays.append(pa.array(pos, type=pa.int32()))
        arrays.extend(pa.array(cols[n], type=arrow_types[n]) for n in names)
        yield pa.RecordBatch.from_arrays(arrays, names=keep + [pos_col] + names)

    ship_package(pages.sparkSession)
    return src.mapInArrow(run, out_schema)


def register_elements_function(spark: SparkSession, name: str, selection: Selection, pos_col: str = "pos") -> None:
    """Make a selection usable in SQL, as a table function of the html text.

    For example ``SELECT url, e.* FROM pages, LATERAL cards(html) e`` after
    registering ``cards``.  Its columns are ``pos`` and the selection's fields;
    a NULL text gives no row.
    """
    ship_package(spark)
    names = [n for n, _ in selection.fields]

    class Elements:
        def eval(self, html: str):
            for pos, item in enumerate(extract_items(html, selection) if html is not None else ()):
                yield (pos, *[item[n] for n in names])

    schema = T.StructType([T.StructField(pos_col, T.IntegerType()), *[T.StructField(n, field_type(f)) for n, f in selection.fields]])
    spark.udtf.register(name, udtf(Elements, returnType=schema, useArrow=True))
