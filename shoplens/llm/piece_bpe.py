"""Encoding and decoding with a sentencepiece BPE model, by a table of prefixes.

Every prefix of a text has one last token: the last one of the prefix's own encoding. An
automaton finds all pieces that end at a character, and the right one is the piece that may
follow the last token of the prefix before it. Walking back through the table gives the ids,
in time proportional to the text, also where it has no spaces at all.
"""

from __future__ import annotations

import codecs
import os
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from shoplens.llm import text as tx
from shoplens.llm.units import SharedModel, UnitIds

MODEL_FILE = "piece_bpe_32k.model"
# Stands for a space in pieces.
SPACE = "▁"
NEVER = float("-inf")


def read_model(path: str | None = None) -> bytes:
    """A sentencepiece model file; by default the one in the folder that TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE), "rb") as file:
        return file.read()


def _one_mark_per_byte(error: UnicodeDecodeError) -> tuple[str, int]:
    return "�" * (error.end - error.start), error.end


codecs.register_error("mark-each-byte", _one_mark_per_byte)


class PieceModel:
    """A BPE model without text normalisation; pieces are told by their ids."""

    def __init__(self, model: bytes):
        import ahocorasick
        from sentencepiece import sentencepiece_model_pb2 as files

        proto = files.ModelProto()
        proto.ParseFromString(model)
        rules = proto.normalizer_spec
        if proto.trainer_spec.model_type != files.TrainerSpec.BPE or rules.precompiled_charsmap or rules.remove_extra_whitespaces:
            raise ValueError("the model must be BPE and leave texts as they are")
        kinds = files.ModelProto.SentencePiece
        self.prefix = " " if rules.add_dummy_prefix else ""
        self.end = proto.trainer_spec.eos_id
        self.unknown = proto.trainer_spec.unk_id
        self.pieces = [p.piece for p in proto.pieces]
        self.score = {p.piece: p.score for p in proto.pieces if p.type == kinds.NORMAL}
        self.bytes = {int(p.piece[1:-1], 16): i for i, p in enumerate(proto.pieces) if p.type == kinds.BYTE}
        self.surface = [p.piece.replace(SPACE, " ").encode() if p.type == kinds.NORMAL else b"" for p in proto.pieces]
        self.surface[self.unknown] = proto.trainer_spec.unk_surface.encode()
        for value, i in self.bytes.items():
            self.surface[i] = bytes([value])
        # Bytes that may follow each other inside a piece; between any others a text can be cut.
        # All characters outside ASCII count as one.
        self.joined = np.zeros((256, 256), bool)
        self.joined[0x80:, 0x80:] = True
        for piece in self.score:
            codes = [c if c < 0x80 else slice(0x80, None) for c in map(ord, piece.replace(SPACE, " "))]
            for pair in zip(codes, codes[1:]):
                self.joined[pair] = True
        self.automaton = ahocorasick.Automaton()
        for i, piece in enumerate(self.pieces):
            if piece in self.score:
                self.automaton.add_word(piece, (i, len(piece)))
        self.automaton.make_automaton()
        self.fits: dict[int, bool] = {}
        self.edges: dict[int, tuple | None] = {}

    def merges(self, text: str) -> tuple[list[str], list[tuple[int, float]]]:
        """Merge a short text step by step: its pieces, and (left position, score) of each step."""
        parts, at, steps = list(text), list(range(len(text))), []
        while len(parts) > 1:
            scores = [self.score.get(a + b, NEVER) for a, b in zip(parts, parts[1:])]
            best = max(scores)
            if best == NEVER:
                break
            i = scores.index(best)
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
            steps.append((at[i], best))
            del at[i + 1]
        return parts, steps

    def _edge(self, piece: int) -> tuple | None:
        """The parts at the piece's two ends while it is built, each with the score of the merge that
        takes it in: (parts at the start, parts at the end, whether scores fall all the time).

        None for a piece that merging never builds.
        """
        if piece in self.edges:
            return self.edges[piece]
        text = self.pieces[piece]
        parts, steps = self.merges(text)
        found = None
        if len(parts) == 1:
            left, right, cuts = [], [], set(range(1, len(text)))
            for position, score in steps:
                inner = min(c for c in cuts if c > position)
                if inner == min(cuts):
                    left.append((text[:inner], score))
                if inner == max(cuts):
                    right.append((text[inner:], score))
                cuts.remove(inner)
            scores = [s for _, s in steps]
            falling = all(a > b for a, b in zip(scores, scores[1:]))
            found = [*left, (text, NEVER)], [*right, (text, NEVER)], falling
        self.edges[piece] = found
        return found

    def compatible(self, a: int, b: int) -> bool:
        """Whether merging the text of two pieces leaves exactly these two."""
        key = a * len(self.pieces) + b
        if key not in self.fits:
            self.fits[key] = self._compatible(a, b)
        return self.fits[key]

    def _compatible(self, a: int, b: int) -> bool:
        left, right = self._edge(a), self._edge(b)
        if left is None or right is None:
            return False
        if not (left[2] and right[2]):
            return self.merges(self.pieces[a] + self.pieces[b])[0] == [self.pieces[a], self.pieces[b]]
        ends, starts, i, j = left[1], right[0], 0, 0
        while True:
            (x, until), (y, other) = ends[i], starts[j]
            across = self.score.get(x + y, NEVER)
            # On equal scores the merge further left comes first.
            if across > max(until, other) or (across == other > until):
                return False
            if until == other == NEVER:
                return True
            i, j = (i + 1, j) if until >= other else (i, j + 1)

    def encode(self, text: str) -> list[int]:
        """The ids of a text whose spaces are written as in pieces."""
        fits, many = self.fits.get, len(self.pieces)
        last, sizes = [-1] * (len(text) + 1), [1] * (len(text) + 1)
        for end, (piece, size) in self.automaton.iter(text):
            end += 1
            if last[end] < 0:
                before = last[end - size]
                if before >= 0:
                    fit = fits(before * many + piece)
                    if fit is None:
                        fit = self.compatible(before, piece)
                else:  # nothing merges with a character that no piece has
                    fit = self._edge(piece)
                if fit:
                    last[end], sizes[end] = piece, size
        ids, at = [], len(text)
        while at:
            if last[at] >= 0:
                ids.append(last[at])
            else:
                ids.extend(self.bytes.get(c, self.unknown) for c in reversed(text[at - 1].encode()))
            at -= sizes[at]
        return ids[::-1]

    def encode_units(self, units: list[bytes]) -> Iterator[bytes]:
        return (array("i", self.encode(u.decode().replace(" ", SPACE))).tobytes() for u in units)


@lru_cache(maxsize=1)
def _encoder(model: SharedModel) -> tuple[PieceModel, UnitIds]:
    pieces = PieceModel(model.read())
    return pieces, UnitIds(pieces.encode_units)


def _encoded(texts: pa.Array, model: SharedModel, end: bool) -> pa.Array:
    pieces, known = _encoder(model)
    texts = pc.replace_substring(pc.fill_null(texts.cast(pa.large_string()), ""), SPACE, " ")
    values, sizes = [np.zeros(0, np.int32)], [np.zeros(1, np.int64)]
    for part in tx.chunks(texts):
        joined = pc.binary_join_element_wise(pa.scalar(pieces.prefix, part.type), part, pa.scalar("", part.type))
        data, offsets = tx.utf8(pc.if_else(pc.equal(part, ""), part, joined))
        start = np.zeros(len(data) + 1, bool)
        start[1:-1] = ~pieces.joined[data[:-1], data[1:]]
        start[offsets] = True
        starts = np.flatnonzero(start[:-1])
        ids, counts = known.ids(data, starts, np.searchsorted(starts, offsets))
        if end:
            ids = np.insert(ids, np.cumsum(counts), pieces.end)
            counts = counts + 1
        values.append(ids.astype(np.int32))
        sizes.append(counts)
    return pa.ListArray.from_arrays(np.cumsum(np.concatenate(sizes)).astype(np.int32), np.concatenate(values))


def _decoded(lists: pa.Array, model: SharedModel) -> pa.Array:
    pieces, _ = _encoder(model)
    surface, values, out = pieces.surface.__getitem__, lists.values.to_numpy(zero_copy_only=False), []
    offsets = lists.offsets.to_pylist()
    for start, end in zip(offsets, offsets[1:]):
        data = b"".join(map(surface, values[start:end].tolist()))
        out.append((data[1:] if pieces.prefix and data[:1] == b" " else data).decode(errors="mark-each-byte"))
    return pa.array(out, pa.string())


def encode(spark: SparkSession, text: Column, model: bytes, end: bool = True) -> Column:
    """Token ids (array<int>) of each whole text, as the sentencepiece library gives them.

    With `end` the model's end id follows. A null or empty text has no other id. Special
    tokens in a text are ordinary text.
    """
    shared = SharedModel(spark, model)

    def run(texts: pa.Array) -> pa.Array:
        return _encoded(texts, shared, end)

    return F.arrow_udf(run, "array<int>")(text)


def decode(spark: SparkSession, ids: Column, model: bytes) -> Column:
    """The text that token ids stand for; null or no ids give an empty text."""
    shared = SharedModel(spark, model)

    def run(lists: pa.Array) -> pa.Array:
        return _decoded(lists, shared)

    return F.arrow_udf(run, "string")(F.coalesce(ids, F.array().cast("array<int>")))


def encode_and_decode(spark: SparkSession, text: Column, model: bytes, end: bool = True) -> Column:
    """`encode` and `decode` of its ids in one Python step: a struct of `ids` and `decoded`."""
    shared = SharedModel(spark, model)

    def run(texts: pa.Array) -> pa.Array:
        ids = _encoded(texts, shared, end)
        return pa.StructArray.from_arrays([ids, _decoded(ids, shared)], ["ids", "decoded"])

    return F.arrow_udf(run, "ids array<int>, decoded string")(text)
