"""Language identification by compression.

Each language has a zstandard dictionary of raw text. A text is compressed with every
dictionary, and the language whose dictionary makes it smallest is chosen. If the runner-up
comes within a narrow margin, the choice is rejected.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Raw text in each dictionary, taken from pieces of so many characters.
DICTIONARY_BYTES = 100_000
PIECE_CHARS = 1000
LEVEL = 5
# Texts of fewer bytes are compressed with each of the dictionary's slices, and the sizes
# added up: a single size is too coarse to tell languages apart by a few words.
SHORT, SLICES = 400, 10
# Share of the size by which the best language must win to be accepted.
MARGIN = 0.01
UNDETERMINED = "und"


def train(
    docs: DataFrame, lang_col: str = "lang", text_col: str = "text", size: int = DICTIONARY_BYTES
) -> dict[str, bytes]:
    """One dictionary per language, from a bounded sample of pieces of the given rows.

    Rows without a language or text are ignored. The result has `size` bytes per language.
    """
    texts = docs.select(F.col(lang_col).alias("lang"), F.lower(F.col(text_col)).alias("body")).where("lang is not null and length(body) > 0")
    counts = dict(texts.groupBy("lang").count().collect())
    if not counts:
        return {}
    wanted = 4 * size // PIECE_CHARS
    share = F.create_map(*(F.lit(x) for lang, n in counts.items() for x in (lang, min(1.0, wanted / n))))
    start = F.greatest(F.lit(1), F.floor(F.length("body") / 2) - PIECE_CHARS // 2).cast("int")
    order = F.xxhash64("body")
    pieces = texts.where(F.pmod(order, F.lit(1_000_000)) < 1_000_000 * share[F.col("lang")]).select(
        "lang", order.alias("order"), F.substring(F.col("body"), start, F.lit(PIECE_CHARS)).alias("piece")
    ).distinct()
    out: dict[str, bytes] = {lang: b"" for lang in sorted(counts, key=lambda x: (-counts[x], x))}
    for lang, _, piece in sorted(pieces.collect()):
        if len(out[lang]) < size:
            out[lang] += piece.encode() + b" "
    return {lang: content[:size] for lang, content in out.items() if content}


def classify(docs: DataFrame, dictionaries: dict[str, bytes], text: str = "text", margin: float = MARGIN) -> Column:
    """Struct of `best` (language of the smallest encoding), `accepted` and `score` (0 to 1).

    A text that is null or has no letter is 'und', never accepted, with score 0; so is
    every text if there is no dictionary. Of equal sizes the language with
    most training rows wins.
    """
    shared = docs.sparkSession.sparkContext.broadcast(dictionaries)

    def run(texts: pa.Array) -> pa.Array:
        import zstandard as zstd

        def encoders(content: bytes, slices: int) -> list:
            size, out = -(-len(content) // slices), []
            for at in range(0, len(content), size):
                raw = zstd.ZstdCompressionDict(content[at : at + size], dict_type=zstd.DICT_TYPE_RAWCONTENT)
                raw.precompute_compress(level=LEVEL)
                out.append(zstd.ZstdCompressor(level=LEVEL, dict_data=raw, write_content_size=False).compress)
            return out

        long, short = ([encoders(c, n) for c in shared.value.values()] for n in (1, SLICES))
        names = list(shared.value)
        best, accepted, scores = [], [], []
        for value in texts:
            body = (value.as_py() or "").lower()
            if not names or not any(map(str.isalpha, body)):
                best.append(UNDETERMINED), accepted.append(False), scores.append(0.0)
                continue
            data = body.encode()
            own = short if len(data) < SHORT else long
            sizes = np.array([sum(len(encode(data)) for encode in encoders) for encoders in own])
            first = int(sizes.argmin())
            rest = np.delete(sizes, first)
            best.append(names[first])
            accepted.append(bool(not len(rest) or rest.min() - sizes[first] > margin * sizes[first]))
            scores.append(float(1 / np.exp2(np.maximum(sizes[first] - sizes, -60.0)).sum()))
        return pa.StructArray.from_arrays([pa.array(best, pa.string()), pa.array(accepted, pa.bool_()), pa.array(scores, pa.float64())], ["best", "accepted", "score"])

    return F.arrow_udf(run, "best string, accepted boolean, score double")(F.col(text).cast("string"))
