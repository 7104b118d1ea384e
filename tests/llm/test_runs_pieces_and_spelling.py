"""Periodic runs, sentencepiece tokens and spelling variants on small made-up tables, against brute force and the library."""

from __future__ import annotations

import re
from collections import Counter
from random import Random

import pytest
from pyspark.sql import functions as F

from shoplens.llm import periodic_runs, piece_bpe, queries, spelling

WORD = re.compile(r"[^\x20\x09-\x0D]+")
ODD = [None, "", " ", " \n\t", "one", "one", "  a b  ", "naïve “quotes” 日本語𝒳   x\x1c \x00 end ", "▁x y ▁▁ z", "</s> <s> <0x41>", " " * 40 + "the" + " " * 17]


def table(spark, texts: list):
    """Texts with ids, a repeated row, and columns whose names the operators use themselves."""
    rows = [(i, t, "clash", 1) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows + rows[-1:], "doc_id long, text string, word string, n long").repartition(3)


def brute_runs(text: str | None) -> tuple[list, str]:
    words, found = WORD.findall(text or ""), []
    for period in range(1, len(words) // 4 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            size = end + period - start
            if end > start and size >= max(6, 4 * period) and not any(a <= start and size <= n and period % p == 0 for a, n, p in found if start + size <= a + n):
                found.append((start, size, period))
            start = end + 1
    dropped = {i for start, size, period in found for i in range(start + period, start + size)}
    return sorted((a, n, p) for a, n, p in found), " ".join(w for i, w in enumerate(words) if i not in dropped)


def test_runs_equal_brute_force(spark):
    r = Random(5)
    texts = [*ODD, "a " * 6, "a " * 5, "x " + "a b " * 4 + "y", "a " * 3000 + "b " + "a " * 77, " ".join(r.choices("abcde", k=4000))]
    for _ in range(300):
        words = []
        for _ in range(r.randint(1, 6)):
            unit = r.choices("abcdefgh"[: r.randint(1, 8)], k=r.randint(1, 12))
            words += unit * r.choice([1, 1, 2, 3, 4, 5, 9]) + unit[: r.randint(0, len(unit))]
        texts.append(" ".join(words))
    found = table(spark, texts).select("text", periodic_runs.collapse_runs(F.col("text")).alias("r")).collect()
    assert len(found) == len(texts) + 1
    for row in found:
        assert ([tuple(x) for x in row.r.runs], row.r.collapsed) == brute_runs(row.text)


def test_pieces_equal_the_library(spark, scratch_dir):
    import sentencepiece

    model = piece_bpe.read_model()
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    r, pieces = Random(2), [library.id_to_piece(i) for i in range(300, 20_000, 7)]
    texts = [*ODD, "the" * 9000, "国" * 50, *("".join(r.choices(pieces, k=r.randint(1, 9))) for _ in range(3000))]
    texts += ["".join(r.choices("thein  ▁é日#=-.\n0123", k=60)) for _ in range(1000)]
    docs = table(spark, texts)
    both = docs.select("text", piece_bpe.encode_and_decode(spark, F.col("text"), model).alias("t"))
    for row in both.collect():
        ids = library.encode(row.text or "", add_eos=True)
        assert (row.t.ids, row.t.decoded) == (ids, library.decode(ids))
    apart = docs.limit(50).select("text", piece_bpe.encode(spark, F.col("text"), model, end=False).alias("ids"))
    for row in apart.select("*", piece_bpe.decode(spark, F.col("ids"), model).alias("back")).collect():
        assert row.ids == library.encode(row.text or "") and row.back == library.decode(row.ids)
    docs.where("false").write.parquet(f"{scratch_dir}/documents.parquet")
    assert queries.document_pieces(spark, scratch_dir).count() == 0


def test_invalid_bytes_decode_as_in_the_library(spark):
    import sentencepiece

    model = piece_bpe.read_model()
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    lists = [[3 + 0xE6, 3 + 0x97, 300], [3 + 0xFF, 3 + 0x41], [3 + 0xF0, 3 + 0x9D, 3 + 0x92, 3 + 0xB3], [1, 400, 2], [], None]
    ids = spark.createDataFrame([(x,) for x in lists], "ids array<int>")
    found = ids.select(piece_bpe.decode(spark, F.col("ids"), model)).collect()
    assert [r[0] for r in found] == [library.decode(x or []) for x in lists]


def brute_variants(words: list, length: int = 7, count: int = 2, ratio: int = 10) -> dict:
    counts = {w: n for w, n in Counter(words).items() if w and len(w) >= length and n >= count}
    less = lambda w: {w[:i] + w[i + 1 :] for i in range(len(w))}
    replaced = lambda a, b: len(a) == len(b) and sum(x != y for x, y in zip(a, b)) == 1
    near = {w: [v for v in counts if replaced(v, w) or v in less(w) or w in less(v)] for w in counts}
    best = {w: min(near[w], key=lambda v: (-counts[v], v), default=None) for w in counts}
    form = {w: v if v and counts[v] >= ratio * counts[w] else None for w, v in best.items()}
    out = {}
    for w in counts:
        root = w
        while form[root]:
            root = form[root]
        out[w] = form[w], root, counts[w], len(near[w]), counts.get(form[w])
    return out


def test_variants_equal_brute_force(spark):
    """Made-up words over few letters, so that many are near each other and letters repeat."""
    r = Random(4)
    words = ["".join(r.choices("aabé", k=r.randint(5, 9))) for _ in range(900)]
    words = [w for w in words for _ in range(r.choice([1, 2, 2, 3, 25, 300]))]
    words += ["keyboard"] * 2000 + ["keyboord"] * 200 + ["keybord"] * 20 + ["keybordd"] * 2 + ["aaaaaaa"] * 40 + ["aaaaaaaa"] * 4 + [None, ""]
    frame = spark.createDataFrame([(w, "clash") for w in words], "word string, key string").repartition(3)
    found = {x.word: tuple(x)[1:] for x in spelling.spelling_variants(frame).collect()}
    assert found == brute_variants(words)
    assert found["keybordd"][1] == "keyboard"
    assert spelling.spelling_variants(frame.where("false")).count() == 0


@pytest.mark.parametrize("text, runs", [(None, []), ("Ñandú ÀB-c İx", ["Ñandú", "Àb", "c", "x"])])
def test_letter_runs(spark, text, runs):
    assert spark.createDataFrame([(text,)], "text string").select(spelling.letter_runs(F.col("text"))).first()[0] == runs
