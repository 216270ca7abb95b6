"""SimHash near-duplicates: 64-bit fingerprints linked when few bits differ.

Candidates come from a ring of segments.  With ``max_bits`` differing bits
over ``max_bits + 1`` segments, some segment starts a chain whose first l
segments together differ in at most ``l * max_bits / segments`` bits, for
every l.  So its first segment is equal and the second differs in at most one
bit: both sides meet in an equi-join on the two segments, one side listing
the one-bit variants.  The budgets of longer chains prune what the join found
before the last one, the Hamming distance itself, decides.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crawlframe.llm.batches import keyed_text, map_slices
from crawlframe.llm.components import connected_components
from crawlframe.session import materialize

BITS = 64


def text_fingerprint(text: str | None, shingle_words: int = 3) -> int:
    """SimHash of the text's word shingles as an unsigned 64-bit number; 0 without words.

    Letters A-Z are lower-cased; words are runs of anything but ASCII white
    space.  A bit is set when more than half of the shingles' hashes set it.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    width = min(shingle_words, len(words))
    digest = xxhash.xxh64_intdigest
    spans = zip(starts[: len(words) - width + 1].tolist(), ends[width - 1 :].tolist())
    hashes = np.array([digest(joined[s:e], 42) for s, e in spans], dtype="<u8")
    counts = np.zeros(BITS, np.int64)
    for at in range(0, len(hashes), 255 * 64):
        bits = np.unpackbits(hashes[at : at + 255 * 64].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        whole = len(bits) // 255 * 255
        counts += bits[:whole].reshape(-1, 255, BITS).sum(axis=1, dtype=np.uint8).sum(axis=0, dtype=np.int64)
        counts += bits[whole:].sum(axis=0, dtype=np.uint8)
    return int(np.packbits(counts * 2 > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3) -> DataFrame:
    """``id, fp`` for every row; ``fp`` holds the fingerprint's 64 bits as a signed integer."""

    def work(piece: pa.RecordBatch) -> dict:
        found = [text_fingerprint(t, shingle_words) for t in piece.column("text").to_pylist()]
        return {"id": piece.column("id"), "fp": np.array(found, dtype=np.uint64).view(np.int64)}

    return map_slices(keyed_text(docs, id_col, text_col), work, "id long, fp long")


def close_fingerprints(prints: DataFrame, max_bits: int = 3) -> DataFrame:
    """Links ``a, b`` (a < b) between distinct fingerprints ``fp`` at most ``max_bits`` apart.

    A link may appear more than once.  ``max_bits`` is 1 to 31.
    """
    segments = max_bits + 1
    width = BITS // segments

    # The 64 bits rotated so that segment ``ring`` comes first (a shift by 64 is none).
    turned = F.expr(f"shiftleft(fp, ring * {width}) | shiftrightunsigned(fp, {BITS} - ring * {width})")
    ring = prints.select("fp").withColumn("ring", F.explode(F.array(*[F.lit(i) for i in range(segments)])))
    ring = ring.select("ring", "fp", turned.alias("turned"))
    head = F.shiftrightunsigned("turned", BITS - 2 * width)
    exact = ring.select("ring", head.alias("chain"), F.col("fp").alias("b"), F.col("turned").alias("turned_b"))
    flips = F.array(F.lit(0).cast("long"), *[F.lit(1 << i).cast("long") for i in range(width)])
    near = ring.withColumn("flip", F.explode(flips)).select(
        "ring", head.bitwiseXOR(F.col("flip")).alias("chain"), F.col("fp").alias("a"), F.col("turned").alias("turned_a")
    )
    met = near.join(exact, ["ring", "chain"]).where("a < b")
    apart = F.col("turned_a").bitwiseXOR(F.col("turned_b"))
    for length in range(3, segments):
        met = met.where(F.bit_count(F.shiftrightunsigned(apart, BITS - length * width)) <= length * max_bits // segments)
    return met.where(F.bit_count(apart) <= max_bits).select("a", "b")


def simhash_groups(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3, max_bits: int = 3
) -> DataFrame:
    """One row per document: its id, ``fingerprint`` (16 hex digits) and ``component_id``.

    ``component_id`` is the smallest id reachable over links of at most
    ``max_bits`` differing bits.  Equal fingerprints collapse to one before
    anything is compared, so copies cost one row however many there are.
    Texts that are null or hold no word have fingerprint zero and group like
    any other; a row whose id is null keeps its row but never names a group.
    """
    rows = materialize(fingerprints(docs, id_col, text_col, shingle_words))
    prints = materialize(rows.groupBy("fp").agg(F.min("id").alias("first_id")))
    found = connected_components(close_fingerprints(prints, max_bits))
    placed = prints.join(found.withColumnRenamed("node", "fp"), "fp", "left").select(
        "fp", "first_id", F.coalesce("component", "fp").alias("component")
    )
    smallest = placed.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = placed.join(smallest, "component").select("fp", "component_id")
    return rows.join(named, "fp").select(
        F.col("id").alias(id_col), F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id"
    )


def keep_one_of_each_group(docs: DataFrame, groups: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """The documents whose id names their group, and those without an id; columns stay as they are."""
    named = groups.groupBy(id_col).agg(F.bool_or(F.col(id_col) == F.col("component_id")).alias("named"))
    return docs.join(named.where(~F.col("named")), id_col, "left_anti")
