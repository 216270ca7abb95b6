"""Documents rearranged so that a model learns to fill in a missing middle, and back again.

A text is cut in two places.  Sentinels are inserted into one byte buffer
before each part, and the parts change places there: a segment and its
neighbour are exchanged by reversing each of them and then both together.
The same exchange undoes itself, so the text comes back byte for byte.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crawlframe.llm.batches import map_slices, slices
from crawlframe.session import ship_package

PLAIN, PSM, SPM = "plain", "psm", "spm"
PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"
# Forms by chance, in percent: texts left as they are, and suffix-first texts among the others.
PLAIN_SHARE, SUFFIX_FIRST_SHARE = 10, 20


def unit_starts(data: bytes) -> np.ndarray:
    """Where each unit begins: a run of the letters A-Z and a-z, or any other single character."""
    codes = np.frombuffer(data, np.uint8)
    letters = ((codes | 32) >= 97) & ((codes | 32) <= 122)
    inside = (codes & 0xC0) == 0x80  # later bytes of a character
    inside[1:] |= letters[1:] & letters[:-1]
    return np.flatnonzero(~inside)


def characters(data: bytes) -> int:
    return len(data) - int(((np.frombuffer(data, np.uint8) & 0xC0) == 0x80).sum())


def draws(key: str) -> list[int]:
    """Four numbers drawn from the key: two cuts and two choices of form."""
    digest = hashlib.sha256(key.encode()).hexdigest()
    return [int(digest[i : i + 8], 16) for i in range(0, 32, 8)]


def exchange(part: np.ndarray, first: int) -> None:
    """Put the first ``first`` bytes of ``part`` behind the rest, by three reversals."""
    for piece in (part[:first], part[first:], part):
        piece[:] = piece[::-1]


def rearrange(data: bytes, key: str) -> tuple[int, str, int | None, int | None, bytes]:
    """Number of units, form, characters of prefix and middle, and the rearranged text."""
    starts = unit_starts(data)
    n = len(starts)
    one, two, plain, suffix_first = draws(key)
    if not data or any(mark in data for mark in (PREFIX, SUFFIX, MIDDLE)) or plain % 100 >= 100 - PLAIN_SHARE:
        return n, PLAIN, None, None, data
    ends = np.append(starts, len(data))
    low, high = (int(ends[c]) for c in sorted((one % (n + 1), two % (n + 1))))
    buffer = bytearray(data)
    for at, mark in ((high, SUFFIX), (low, MIDDLE), (0, PREFIX)):
        buffer[at:at] = mark
    view, marked_low = np.frombuffer(buffer, np.uint8), low + len(PREFIX)
    marked_high = high + len(PREFIX) + len(MIDDLE)
    if suffix_first % 100 < SUFFIX_FIRST_SHARE:
        form = SPM
        exchange(view, marked_high)
    else:
        form = PSM
        exchange(view[marked_low:], marked_high - marked_low)
    return n, form, characters(data[:low]), characters(data[low:high]), bytes(buffer)


def restore(output: bytes, form: str) -> bytes:
    """The text that :func:`rearrange` was given."""
    if form == PLAIN:
        return output
    buffer = bytearray(output)
    view = np.frombuffer(buffer, np.uint8)
    if form == SPM:
        exchange(view, buffer.find(PREFIX))
    else:
        suffix = buffer.find(SUFFIX)
        exchange(view[suffix:], buffer.find(MIDDLE) - suffix)
    del view  # a buffer that is looked at cannot shrink
    for mark in (SUFFIX, MIDDLE, PREFIX):
        at = buffer.find(mark)
        del buffer[at : at + len(mark)]
    return bytes(buffer)


def fill_in_middle(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", seed: int = 1) -> DataFrame:
    """One row per document: id, ``n`` units, ``form``, ``prefix_chars``, ``middle_chars`` and ``output``.

    Cuts fall between units: runs of the letters A-Z and a-z, or other single
    characters.  Both cuts and the form depend on the seed and the id alone,
    so rows that share an id, or have none, are cut by the same draws.  ``psm``
    puts the middle last, ``spm`` the suffix first as well; ``plain`` texts stay
    as they are and have no part lengths: every tenth by chance, empty and
    null texts, and those that hold a sentinel themselves.
    """

    def work(piece: pa.RecordBatch) -> dict:
        texts, keys = piece.column("text").to_pylist(), piece.column("key").to_pylist()
        columns = zip(*(rearrange(text, key) for text, key in zip(texts, keys))) if texts else [[]] * 5
        return {"id": piece.column("id")} | dict(zip(("n", "form", "prefix_chars", "middle_chars", "output"), map(list, columns)))

    key = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id_col).cast("string"), F.lit("")))
    text = F.coalesce(F.col(text_col), F.lit("")).cast("binary")
    rows = docs.select(F.col(id_col).alias("id"), key.alias("key"), text.alias("text"))
    made = map_slices(rows, work, "id long, n long, form string, prefix_chars long, middle_chars long, output binary")
    return made.withColumn("output", F.col("output").cast("string")).withColumnRenamed("id", id_col)


def restore_texts(made: DataFrame, output_col: str = "output", form_col: str = "form", into: str = "text") -> DataFrame:
    """The table with the original text of every row in the new column ``into``."""
    ship_package(made.sparkSession)
    rows = made.select("*", F.col(output_col).cast("binary").alias(into))

    def run(batches):
        for piece in slices(batches):
            outputs, forms = piece.column(into).to_pylist(), piece.column(form_col).to_pylist()
            texts = pa.array([restore(o, f) for o, f in zip(outputs, forms)], pa.binary())
            yield piece.set_column(piece.schema.get_field_index(into), into, texts)

    schema = T.StructType([*made.schema.fields, T.StructField(into, T.BinaryType())])
    return rows.mapInArrow(run, schema).withColumn(into, F.col(into).cast("string"))
