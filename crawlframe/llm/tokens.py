"""SentencePiece encoding and decoding, with long texts encoded in parallel chunks.

A text is cut into chunks at fixed places, wherever they fall.  What crosses
a cut is not known yet, so each chunk answers for every piece that could:
its transfer matrix holds 0 where an entering and a leaving piece belong to
one valid segmentation, and minus infinity elsewhere (left out).  Max-plus
products chain the matrices associatively, one backward step picks the piece
at every cut, and each chunk then encodes its own stretch independently.

Byte-pair segmentations allow this because a sequence of pieces is the
encoding of its text exactly when every stretch of it is.  The result is the
encoding that the model gives for the whole text.
"""

from __future__ import annotations

import os
from functools import reduce
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2

from crawlframe.llm.batches import arrow_schema, keyed_text, slices
from crawlframe.session import materialize, ship_package

MODEL_FILE = "piece_bpe_32k.model"

# A piece that lies across a cut, as its start and end in the text.
Crossing = tuple[int, int]
Transfer = dict[Crossing, dict[Crossing, float]]


def default_model() -> str:
    """The model file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE)


class Pieces:
    """A byte-pair model read from its serialized form, applied to stretches of a text.

    The text is taken as it stands: the space that models put before a text
    is the caller's to add.
    """

    def __init__(self, model: bytes):
        spec = sentencepiece_model_pb2.ModelProto()
        spec.ParseFromString(model)
        if spec.trainer_spec.model_type != 2 or not spec.trainer_spec.byte_fallback or spec.normalizer_spec.precompiled_charsmap:
            raise ValueError("a byte-pair model with byte fallback and without text normalisation is needed")
        self.prefix = " " if spec.normalizer_spec.add_dummy_prefix else ""
        spec.normalizer_spec.add_dummy_prefix = False
        self.processor = sentencepiece.SentencePieceProcessor(model_proto=spec.SerializeToString())
        # Characters each piece covers; of the bytes of one character, only the first counts.
        self.lengths = np.array(
            [int(int(p.piece[3:5], 16) & 0xC0 != 0x80) if p.type == 6 else len(p.piece) for p in spec.pieces], dtype=np.int64
        )
        self.longest = int(self.lengths.max())

    def encode(self, text: str) -> list[int]:
        return self.processor.encode(text, num_threads=1)

    def first(self, text: str, start: int, end: int) -> Crossing:
        """Where the first piece of ``text[start:end]`` lies."""
        return start, start + max(1, int(self.lengths[self.encode(text[start:end])[0]]))

    def last(self, text: str, start: int, end: int) -> Crossing:
        """Where the last piece of ``text[start:end]`` lies."""
        ids = self.encode(text[start:end])
        lengths = self.lengths[ids]
        return end - int(lengths[np.flatnonzero(lengths)[-1]]), end


def word_starts(text: str, start: int, end: int) -> tuple[int, int] | None:
    """The first and last position in ``start < p < end`` where a space follows another character.

    No piece holds a space after another character, so every segmentation
    breaks there.
    """
    first = next((p for p in range(start + 1, end) if text[p] == " " and text[p - 1] != " "), None)
    if first is None:
        return None
    return first, next(p for p in range(end - 1, start, -1) if text[p] == " " and text[p - 1] != " ")


def transfer(pieces: Pieces, text: str, start: int, end: int, is_first: bool, is_last: bool) -> Transfer:
    """The chunk ``text[start:end]`` as a matrix from pieces across its start to pieces across its end.

    ``text`` reaches a longest piece further on both sides, where there is more.
    """
    reach = pieces.longest
    begins = [start] if is_first else list(range(max(0, start - reach), start))
    ends = [end] if is_last else list(range(end, min(len(text), end + reach - 1) + 1))
    breaks = word_starts(text, start, end)
    if breaks:
        # All segmentations agree at the breaks, so any valid entry fits any valid exit.
        entries = [(b, b) if is_first else pieces.first(text, b, breaks[0]) for b in begins]
        exits = {pieces.last(text, breaks[1], e) for e in ends}
        exits = {x: 0.0 for x in exits if x[0] < end}
        return {entry: exits for entry in entries if entry[1] >= start}
    found: Transfer = {}
    for begin in begins:
        for stop in ends:
            entry = (begin, begin) if is_first else pieces.first(text, begin, stop)
            leaving = pieces.last(text, begin, stop)
            if entry[1] >= start and leaving[0] < end and (entry[1] <= leaving[0] or entry == leaving):
                found.setdefault(entry, {})[leaving] = 0.0
    return found


def compose(left: Transfer, right: Transfer) -> Transfer:
    """The max-plus product of two transfer matrices."""
    out: Transfer = {}
    for entry, row in left.items():
        for middle, score in row.items():
            for leaving, more in right.get(middle, {}).items():
                best = out.setdefault(entry, {})
                best[leaving] = max(best.get(leaving, -np.inf), score + more)
    return out


def crossings(transfers: list[Transfer]) -> list[Crossing]:
    """The piece at every cut of a text, its end included, from the chunks' matrices in order."""
    so_far = list(accumulate(transfers, compose))
    reached = [reduce(lambda a, b: a | b, t.values()) for t in so_far]
    found = [max(reached[-1], key=reached[-1].get)]
    for done, following in zip(reversed(reached[:-1]), reversed(transfers[1:])):
        scores = {c: s + following[c][found[-1]] for c, s in done.items() if found[-1] in following.get(c, {})}
        found.append(max(scores, key=scores.get))
    return found[::-1]


def encode_texts(
    docs: DataFrame, model_path: str, id_col: str = "doc_id", text_col: str = "text", chunk_chars: int = 8192
) -> DataFrame:
    """``id, tokens`` for every row: the token ids the model gives for the whole text.

    A text of up to ``chunk_chars`` characters is one chunk.  Longer ones are
    spread over the cluster chunk by chunk, equal texts once.  A null text
    gives null, an empty one no tokens.
    """
    spark = docs.sparkSession
    ship_package(spark)
    with open(model_path, "rb") as file:
        model = spark.sparkContext.broadcast(file.read())
    whole = keyed_text(docs, id_col, text_col)
    is_long = F.coalesce(F.length("text") > chunk_chars, F.lit(False))

    def encode_short(batches):
        pieces = Pieces(model.value)
        for piece in slices(batches):
            texts = piece.column("text").to_pylist()
            tokens = pieces.processor.encode([pieces.prefix + t if t else "" for t in texts], num_threads=1)
            tokens = [None if t is None else ids for t, ids in zip(texts, tokens)]
            yield pa.RecordBatch.from_arrays([piece.column("id"), pa.array(tokens, pa.list_(pa.int32()))], schema=short_fields)

    short_fields = arrow_schema("id long, tokens array<int>")
    short = whole.where(~is_long).mapInArrow(encode_short, "id long, tokens array<int>")
    long = whole.where(is_long).withColumn("digest", F.sha2(F.encode("text", "UTF-8"), 256))
    return short.unionByName(
        long.select("id", "digest").join(encode_long(long, model, chunk_chars), "digest").select("id", "tokens")
    ).withColumnRenamed("id", id_col)


def encode_long(texts: DataFrame, model, chunk_chars: int) -> DataFrame:
    """``digest, tokens`` for every distinct text of ``digest, text``."""
    chunk_ddl = "digest string, chunk int, chunks int, before int, size int, part string"
    chunk_fields = arrow_schema(chunk_ddl)

    def cut(batches):
        pieces = Pieces(model.value)
        for piece in slices(batches, 16):
            rows = []
            for digest, text in zip(piece.column("digest").to_pylist(), piece.column("text").to_pylist()):
                text = pieces.prefix + text
                starts = range(0, len(text), chunk_chars)
                for i, start in enumerate(starts):
                    before = min(start, pieces.longest)
                    part = text[start - before : start + chunk_chars + pieces.longest]
                    rows.append((digest, i, len(starts), before, min(chunk_chars, len(text) - start), part))
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), chunk_fields)], schema=chunk_fields)

    chunks = texts.select("digest", "text").mapInArrow(cut, chunk_ddl)
    chunks = materialize(chunks.groupBy("digest", "chunk").agg(*[F.first(c).alias(c) for c in ("chunks", "before", "size", "part")]))

    link_ddl = "digest string, chunk int, entry_start int, entry_end int, exit_start int, exit_end int"
    link_fields = arrow_schema(link_ddl)

    def answer(batches):
        """One row per entry of a chunk's matrix, in positions relative to its cuts."""
        pieces = Pieces(model.value)
        for piece in slices(batches, 64):
            rows = []
            for c in piece.to_pylist():
                start, end = c["before"], c["before"] + c["size"]
                found = transfer(pieces, c["part"], start, end, c["chunk"] == 0, c["chunk"] == c["chunks"] - 1)
                rows += [(c["digest"], c["chunk"], i[0] - start, i[1] - start, o[0] - end, o[1] - end) for i, r in found.items() for o in r]
            yield pa.RecordBatch.from_arrays([pa.array(x, f.type) for x, f in zip(zip(*rows), link_fields)], schema=link_fields)

    span_ddl = "digest string, chunk int, skip int, over int"
    span_fields = arrow_schema(span_ddl)

    def choose(table: pa.Table) -> pa.Table:
        """Per chunk, how far the pieces at its two cuts reach over them."""
        matrices: dict[int, Transfer] = {}
        for r in table.to_pylist():
            row = matrices.setdefault(r["chunk"], {}).setdefault((r["entry_start"], r["entry_end"]), {})
            row[(r["exit_start"], r["exit_end"])] = 0.0
        over = [c[1] for c in crossings([matrices[k] for k in sorted(matrices)])]
        digest = table.column("digest")[0].as_py()
        return pa.Table.from_arrays(
            [pa.array(x, f.type) for x, f in zip(([digest] * len(over), range(len(over)), [0, *over[:-1]], over), span_fields)],
            schema=span_fields,
        )

    spans = chunks.mapInArrow(answer, link_ddl).groupBy("digest").applyInArrow(choose, span_ddl)

    def encode_part(batches):
        pieces = Pieces(model.value)
        for piece in slices(batches, 64):
            rows = piece.to_pylist()
            own = [r["part"][r["before"] + r["skip"] : r["before"] + r["size"] + r["over"]] for r in rows]
            tokens = pieces.processor.encode(own, num_threads=1)
            columns = [piece.column("digest"), piece.column("chunk"), pa.array(tokens, pa.list_(pa.int32()))]
            yield pa.RecordBatch.from_arrays(columns, schema=token_fields)

    token_ddl = "digest string, chunk int, tokens array<int>"
    token_fields = arrow_schema(token_ddl)
    parts = chunks.join(spans, ["digest", "chunk"]).mapInArrow(encode_part, token_ddl)
    in_order = F.array_sort(F.collect_list(F.struct("chunk", "tokens")))
    return parts.groupBy("digest").agg(F.flatten(F.transform(in_order, lambda x: x["tokens"])).alias("tokens"))


def piece_texts(model: bytes) -> pa.Array:
    """The UTF-8 bytes that every token id stands for; none for control pieces."""
    spec = sentencepiece_model_pb2.ModelProto()
    spec.ParseFromString(model)
    texts = {2: lambda p: spec.trainer_spec.unk_surface.encode(), 3: lambda p: b"", 6: lambda p: bytes([int(p[3:5], 16)])}
    return pa.array([texts.get(p.type, lambda p: p.replace("\u2581", " ").encode())(p.piece) for p in spec.pieces], pa.binary())


def joined_texts(tokens: pa.ListArray, pieces: pa.Array) -> pa.Array:
    """The text of every token list, without the space put before it; bytes that are no UTF-8 become U+FFFD."""
    # A slice of a batch still refers to the values of the whole batch; only its own are looked up.
    start, end = tokens.offsets[0].as_py(), tokens.offsets[-1].as_py()
    own = pieces.take(tokens.values.slice(start, end - start))
    found = pc.binary_join(pa.ListArray.from_arrays(pc.subtract(tokens.offsets, start), own), b"")
    try:
        texts = found.cast(pa.string())
    except pa.ArrowInvalid:
        texts = pa.array([None if t is None else t.decode("utf-8", "replace") for t in found.to_pylist()], pa.string())
    texts = pc.if_else(pc.starts_with(texts, " "), pc.utf8_slice_codeunits(texts, 1), texts)
    return pc.if_else(tokens.is_valid(), texts, pa.scalar(None, pa.string()))


def decode_tokens(encoded: DataFrame, model_path: str, tokens_col: str = "tokens", id_col: str = "doc_id") -> DataFrame:
    """``id, tokens, text``: the text that every row's token ids stand for (null for null)."""
    ship_package(encoded.sparkSession)
    with open(model_path, "rb") as file:
        model = encoded.sparkSession.sparkContext.broadcast(file.read())
    fields = arrow_schema("id long, tokens array<int>, text string")

    def run(batches):
        pieces = piece_texts(model.value)
        for piece in slices(batches):
            tokens = piece.column("tokens").cast(fields.field(1).type)
            yield pa.RecordBatch.from_arrays([piece.column("id"), tokens, joined_texts(tokens, pieces)], schema=fields)

    rows = encoded.select(F.col(id_col).alias("id"), F.col(tokens_col).alias("tokens"))
    return rows.mapInArrow(run, "id long, tokens array<int>, text string").withColumnRenamed("id", id_col)
