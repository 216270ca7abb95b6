"""Lines repeated across documents: kept in the first document, dropped from the others.

Two Bloom filters find the repeats.  Every document sends 8-byte hashes of
its distinct lines, packed by filter section; a section's task adds each hash
to a once-seen filter, or, when that already holds it, to a twice-seen
filter.  The twice-seen filter goes back to all tasks, and only lines it may
hold are shuffled, as 128-bit digests with their document, to confirm the
repeat and choose the first occurrence exactly.
"""

from __future__ import annotations

import hashlib
import zlib

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType

from crawlframe.llm.batches import arrow_schema, keyed_text, map_slices, slices
from crawlframe.session import materialize, ship_package

BLANK = " \t\n\v\f\r"
# Filter sections, and bits of a section: once-seen filters stay in the task
# that fills them; the twice-seen filter (1024 x 32 KiB = 32 MiB) is sent to
# every task.  Its size is fixed: on more repeats than it separates well,
# more lines are shuffled for confirmation, and the result stays the same.
SECTIONS = 1024
ONCE_BITS = 1 << 21
TWICE_BITS = 1 << 18
# Hashes a task gathers before it sends them on.
FLUSH_HASHES = 1 << 20


def line_key(line: str) -> bytes:
    """What makes two lines equal: white space at the ends and the case of A-Z do not count."""
    return line.strip(BLANK).encode("utf-8", "surrogatepass").lower()


def line_keys(text: str | None, min_chars: int) -> set[bytes]:
    """The distinct keys of a text's lines that have at least ``min_chars`` characters."""
    return {line_key(x) for x in (text or "").split("\n") if len(x) >= min_chars and len(x.strip(BLANK)) >= min_chars}


def slots(hashes: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """The two positions of each hash in a filter section of ``bits`` bits (a power of two)."""
    low = hashes & np.uint64(bits - 1)
    high = (hashes >> np.uint64(24)) & np.uint64(bits - 1)
    return low.astype(np.int64), high.astype(np.int64)


def section_of(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(54)).astype(np.int64)


def packed_hashes(docs: DataFrame, min_chars: int) -> DataFrame:
    """``section, hashes``: the hashes of each document's distinct lines, many to a row."""
    fields = arrow_schema("section int, hashes binary")

    def flush(found: list[int]):
        hashes, counts = np.unique(np.array(found, dtype=np.uint64), return_counts=True)
        hashes = np.repeat(hashes, np.minimum(counts, 2))  # two of a common line tell as much as all
        sections, starts = np.unique(section_of(hashes), return_index=True)
        parts = [x.tobytes() for x in np.split(hashes, starts[1:])]
        return pa.RecordBatch.from_arrays([pa.array(sections, pa.int32()), pa.array(parts, pa.binary())], schema=fields)

    def run(batches):
        found: list[int] = []
        for piece in slices(batches):
            for text in piece.column("text").to_pylist():
                found += [xxhash.xxh3_64_intdigest(k) for k in line_keys(text, min_chars)]
                if len(found) >= FLUSH_HASHES:
                    yield flush(found)
                    found = []
        if found:
            yield flush(found)

    return docs.mapInArrow(run, "section int, hashes binary")


def twice_seen(packed: DataFrame) -> DataFrame:
    """``section, bits``: per section the filter of hashes that were seen at least twice, compressed."""
    fields = arrow_schema("section int, bits binary")

    def section_filter(section: int, marked: np.ndarray) -> pa.RecordBatch:
        bits = zlib.compress(np.packbits(marked).tobytes(), 1)
        return pa.RecordBatch.from_arrays([pa.array([section], pa.int32()), pa.array([bits], pa.binary())], schema=fields)

    def run(batches):
        current, once, twice = None, None, None
        for batch in batches:
            for section, data in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                if section != current:
                    if current is not None:
                        yield section_filter(current, twice)
                    current, once, twice = section, np.zeros(ONCE_BITS, dtype=bool), np.zeros(TWICE_BITS, dtype=bool)
                hashes, counts = np.unique(np.frombuffer(data, dtype=np.uint64), return_counts=True)
                first, second = slots(hashes, ONCE_BITS)
                again = hashes[(once[first] & once[second]) | (counts > 1)]
                once[first] = once[second] = True
                first, second = slots(again, TWICE_BITS)
                twice[first] = twice[second] = True
        if current is not None:
            yield section_filter(current, twice)

    ordered = packed.repartition("section").sortWithinPartitions("section")
    return ordered.mapInArrow(run, "section int, bits binary")


def suspects(docs: DataFrame, min_chars: int) -> DataFrame:
    """``digest, id`` of every line, once per document, that the twice-seen filter may hold."""
    spark = docs.sparkSession
    filters = {r.section: r.bits for r in twice_seen(packed_hashes(docs, min_chars)).collect()}
    shared = spark.sparkContext.broadcast(filters)
    fields = arrow_schema("digest binary, id long")

    def run(batches):
        marked = np.zeros((SECTIONS, TWICE_BITS // 8), dtype=np.uint8)
        for section, bits in shared.value.items():
            marked[section] = np.frombuffer(zlib.decompress(bits), dtype=np.uint8)

        def holds(section, slot):
            return (marked[section, slot >> 3] >> (7 - (slot & 7)).astype(np.uint8)) & 1

        for piece in slices(batches):
            keys, owners = [], []
            for owner, text in zip(piece.column("id").to_pylist(), piece.column("text").to_pylist()):
                own = line_keys(text, min_chars)
                keys += own
                owners += [owner] * len(own)
            if not keys:
                continue
            hashes = np.array([xxhash.xxh3_64_intdigest(k) for k in keys], dtype=np.uint64)
            section, (first, second) = section_of(hashes), slots(hashes, TWICE_BITS)
            hit = np.flatnonzero(holds(section, first) & holds(section, second)).tolist()
            digests = [digest(keys[i]) for i in hit]
            yield pa.RecordBatch.from_arrays(
                [pa.array(digests, pa.binary()), pa.array([owners[i] for i in hit], pa.int64())], schema=fields
            )

    return docs.mapInArrow(run, "digest binary, id long")


def digest(key: bytes) -> bytes:
    return hashlib.blake2b(key, digest_size=16).digest()


def drop_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_chars: int = 10) -> DataFrame:
    """The documents without lines that an earlier document holds, with ``n_lines`` and ``n_dropped``.

    Two lines are equal when they differ only in white space at their ends
    and in the case of A-Z.  A line of at least ``min_chars`` characters that
    at least two documents hold stays (every time) in the document with the
    smallest id and goes from all others.  Other lines stay as they are.
    ``n_lines`` counts lines before dropping; a null or empty text is one
    empty line and comes out empty.  All other columns pass through, except
    that earlier columns named ``n_lines`` or ``n_dropped`` are replaced.
    Rows with a null id keep all their lines and take no part in the choice.
    """
    spark = docs.sparkSession
    ship_package(spark)
    known = keyed_text(docs, id_col, text_col).where("id is not null")
    found = materialize(suspects(known, min_chars))
    owners = found.groupBy("digest").agg(F.min("id").alias("first_id"), F.max("id").alias("last_id"))
    # A table of its own, so that the join below can split the rows of a very common line.
    repeated = materialize(owners.where("first_id < last_id").select("digest", "first_id"))
    later = found.join(repeated, "digest").where("id > first_id")
    drops = later.groupBy("id").agg(F.collect_set("digest").alias("_drops"))
    kept = docs.drop("n_lines", "n_dropped")
    joined = kept.join(drops.withColumnRenamed("id", "_drop_id"), F.col(id_col) == F.col("_drop_id"), "left").drop("_drop_id")
    schema = StructType(kept.schema.fields).add("n_lines", LongType()).add("n_dropped", LongType())
    place = kept.columns.index(text_col)

    def run(batches):
        for piece in slices(batches):
            texts, lines, dropped = [], [], []
            for text, gone in zip(piece.column(place).to_pylist(), piece.column(piece.num_columns - 1).to_pylist()):
                own = (text or "").split("\n")
                left = own
                if gone:
                    gone = set(gone)
                    left = [x for x in own if len(x) < min_chars or digest(line_key(x)) not in gone]
                texts.append("\n".join(left) if gone else text or "")
                lines.append(len(own))
                dropped.append(len(own) - len(left))
            columns = [piece.column(i) for i in range(piece.num_columns - 1)]
            columns[place] = pa.array(texts, piece.schema.field(place).type)
            names = [*piece.schema.names[:-1], "n_lines", "n_dropped"]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(lines, pa.int64()), pa.array(dropped, pa.int64())], names=names)

    return joined.mapInArrow(run, schema)
