"""Byte-level BPE encoding and decoding with a rank file, through a sentencepiece model.

The model is serialised straight from the vocabulary: every byte of a token becomes one
character, the score is the negative rank, and nothing is normalised. Merging the
best-scored pair first is then the same as merging the lowest rank first.
"""

from __future__ import annotations

import base64
import codecs
import os
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from shoplens.llm import text as tx
from shoplens.llm.units import SharedModel, UnitIds

# Splits a text into the pieces that are encoded separately.
SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
RANK_FILE = "byte_bpe_50k.tiktoken"
# Bytes 0 to 255 stand as the characters from U+0100 on, none of which is white space.
BYTE_CHARACTERS = "".join(chr(0x100 + b) for b in range(256))
# White space characters outside ASCII, in UTF-8.
OTHER_SPACE = re.compile(
    rb"\xc2[\x85\xa0]|\xe1\x9a\x80|\xe2\x80[\x80-\x8a\xa8\xa9\xaf]|\xe2\x81\x9f|\xe3\x80\x80"
)

# Encoded units that a Python worker keeps: few, since the library encodes new ones quickly.
REMEMBERED = 100_000


def read_ranks(path: str | None = None) -> list[bytes]:
    """The tokens of a rank file in rank order; by default the one in the folder TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE), "rb") as lines:
        ranked = {int(rank): base64.b64decode(token) for token, rank in map(bytes.split, lines)}
    return [ranked[i] for i in range(len(ranked))]


def as_characters(piece: bytes) -> str:
    return codecs.charmap_decode(piece, "strict", BYTE_CHARACTERS)[0]


def serialise_model(tokens: list[bytes]) -> bytes:
    """A sentencepiece BPE model whose ids are the ranks; the unknown piece follows the last."""
    from sentencepiece import sentencepiece_model_pb2 as model

    out = model.ModelProto()
    for rank, token in enumerate(tokens):
        out.pieces.add(piece=as_characters(token), score=-float(rank))
    out.pieces.add(piece="<unk>", score=0.0, type=model.ModelProto.SentencePiece.UNKNOWN)
    out.trainer_spec.model_type = model.TrainerSpec.BPE
    out.trainer_spec.vocab_size = len(out.pieces)
    out.normalizer_spec.name = "identity"
    out.normalizer_spec.add_dummy_prefix = False
    out.normalizer_spec.remove_extra_whitespaces = False
    out.normalizer_spec.escape_whitespaces = False
    return out.SerializeToString()


class PieceEncoder:
    """Encodes units: a word with the white space character before it, or the white space before that.

    Pieces never reach across units, except around white space outside ASCII, so a text that
    has some is one unit.
    """

    def __init__(self, model: bytes):
        import regex
        import sentencepiece

        self.split = regex.compile(SPLIT_PATTERN.replace(r"\s", r"\p{White_Space}")).findall
        self.processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        # The bytes of each id; the unknown piece stands for none.
        pieces = map(self.processor.id_to_piece, range(self.processor.get_piece_size() - 1))
        self.surface = [bytes(ord(c) - 0x100 for c in piece) for piece in pieces] + [b""]

    def encode_units(self, units: list[bytes]) -> Iterator[bytes]:
        pieces = [self.split(unit.decode()) for unit in units]
        flat = [p for own in pieces for p in own]
        encode = self.processor.encode
        ids = encode(as_characters("\0".join(flat).encode()).split(BYTE_CHARACTERS[0])) if flat else []
        if len(ids) != len(flat):  # some piece has a zero byte itself
            ids = encode([as_characters(p.encode()) for p in flat])
        at = 0
        for own in pieces:
            yield array("i", (i for x in ids[at : at + len(own)] for i in x)).tobytes()
            at += len(own)


def _units(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where units start, and the index of each text's first unit (with the end)."""
    raw = data.tobytes()
    space = np.frombuffer(raw.translate(tx.SAME), np.uint8) == 0x20
    text_start = np.zeros(len(data) + 1, bool)
    text_start[offsets] = True
    before, after = np.zeros(len(data), bool), np.zeros(len(data), bool)
    before[1:] = space[:-1]
    after[:-1] = ~space[1:] & ~text_start[1:-1]
    start = text_start[:-1] | (space & (~before | after))
    for match in OTHER_SPACE.finditer(raw):
        text = np.searchsorted(offsets, match.start(), "right") - 1
        start[offsets[text] + 1 : offsets[text + 1]] = False
    starts = np.flatnonzero(start)
    return starts, np.searchsorted(starts, offsets)


@lru_cache(maxsize=1)
def _encoder(model: SharedModel) -> tuple[PieceEncoder, UnitIds]:
    pieces = PieceEncoder(model.read())
    return pieces, UnitIds(pieces.encode_units, REMEMBERED)


def _encoded(texts: pa.Array, model: SharedModel) -> pa.Array:
    _, known = _encoder(model)
    sizes, values = [np.zeros(1, np.int64)], [np.zeros(0, np.int32)]
    for part in tx.chunks(texts):
        data, offsets = tx.utf8(part)
        ids, counts = known.ids(data, *_units(data, offsets))
        sizes.append(counts)
        values.append(ids)
    return pa.ListArray.from_arrays(np.cumsum(np.concatenate(sizes)).astype(np.int32), np.concatenate(values))


def _decoded(lists: pa.Array, model: SharedModel) -> pa.Array:
    token = _encoder(model)[0].surface.__getitem__
    values, offsets = lists.values.to_numpy(zero_copy_only=False), lists.offsets.to_pylist()
    return pa.array([b"".join(map(token, values[a:b].tolist())) for a, b in zip(offsets, offsets[1:])], pa.binary())


def encode(spark: SparkSession, text: Column, tokens: list[bytes]) -> Column:
    """Token ids (array<int>) of each whole text; a null or empty text has none.

    Special tokens are not recognised: their strings are ordinary text. The model that
    tasks receive has the vocabulary's size.
    """
    model = SharedModel(spark, serialise_model(tokens))

    def run(texts: pa.Array) -> pa.Array:
        return _encoded(texts, model)

    return F.arrow_udf(run, "array<int>")(text)


def decode(spark: SparkSession, ids: Column, tokens: list[bytes]) -> Column:
    """The bytes (binary) that token ids stand for; null or no ids give no bytes."""
    model = SharedModel(spark, serialise_model(tokens))

    def run(lists: pa.Array) -> pa.Array:
        return _decoded(lists, model)

    return F.arrow_udf(run, "binary")(F.coalesce(ids, F.array().cast("array<int>")))


def encode_and_decode(spark: SparkSession, text: Column, tokens: list[bytes]) -> Column:
    """`encode` and `decode` of its ids in one Python step: a struct of `ids` and `decoded`."""
    model = SharedModel(spark, serialise_model(tokens))

    def run(texts: pa.Array) -> pa.Array:
        ids = _encoded(texts, model)
        return pa.StructArray.from_arrays([ids, _decoded(ids, model)], ["ids", "decoded"])

    return F.arrow_udf(run, "ids array<int>, decoded binary")(text)
