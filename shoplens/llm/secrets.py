"""Secrets in texts: known formats by pattern, others by character Markov models.

Two models, of random strings and of ordinary identifiers, hold the log-probability of each
character after the one before it. A stretch of a long run of identifier characters is a secret
when the random model explains it better by a wide enough margin.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Kind, pattern, the group whose length counts, and its least length.
FORMATS = [
    ("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    ("access", r"AKIA[A-Z0-9]+", 0, 20),
    ("hex", r"[0-9a-f]{24,}", 0, 24),
]
# Runs that the character models judge; a shorter one has too few pairs to tell it from a rare word.
CANDIDATE = r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{12,}"
ALPHABET = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789+/_=-"
WIDTH = len(ALPHABET) + 1
# Least log-likelihood ratio of a secret, and the count added to every pair of characters.
MARGIN, SMOOTHING = 10.0, 0.5
# Share of a character's own frequency in its probability, so that a pair of common characters that
# the samples lack says little.
SINGLE = 0.2
MASK = "[secret]"
SPANS = "array<struct<start:int,kind:string,end:int>>"
STRETCHES = "array<struct<start:int,end:int>>"


def _pair(text: Column, at: Column) -> Column:
    """Number of the pair of characters that ends at a position (1-based)."""
    code = lambda i: F.instr(F.lit(ALPHABET), F.substring(text, i, F.lit(1)))
    return code(at - 1) * WIDTH + code(at)


def train(samples: DataFrame) -> list[float]:
    """Log-likelihood ratios of character pairs from labelled strings (`value`, `random`).

    Strings of fewer than two characters and rows with a null are ignored. The result has one
    number for each pair of the alphabet, all zero without samples of both kinds.
    """
    long = samples.where("length(value) > 1 and random is not null")
    pairs = long.select("random", F.explode(F.transform(F.sequence(F.lit(2), F.length("value")), lambda i: _pair(F.col("value"), i))).alias("pair"))
    counts = {(r.random, r.pair): r["count"] for r in pairs.groupBy("random", "pair").count().collect()}
    rows = {(kind, a): SMOOTHING * WIDTH + sum(counts.get((kind, a * WIDTH + b), 0) for b in range(WIDTH)) for kind in (True, False) for a in range(WIDTH)}
    if len({kind for kind, _ in counts}) < 2:
        return [0.0] * WIDTH**2
    from math import log

    ends = {(kind, b): sum(counts.get((kind, a * WIDTH + b), 0) for a in range(WIDTH)) + SMOOTHING for kind in (True, False) for b in range(WIDTH)}
    every = {kind: sum(ends[kind, b] for b in range(WIDTH)) for kind in (True, False)}

    def chance(kind: bool, pair: int) -> float:
        own = (counts.get((kind, pair), 0) + SMOOTHING) / rows[kind, pair // WIDTH]
        return log((1 - SINGLE) * own + SINGLE * ends[kind, pair % WIDTH] / every[kind])

    return [chance(True, pair) - chance(False, pair) for pair in range(WIDTH**2)]


def _found(text: Column, pattern: str, kind: str, group: int, stretches) -> Column:
    """Spans in the leftmost matches that do not overlap: `stretches` of the match and the group's text.

    The lengths of the matches and of the text between them add up to their positions.
    """
    hits = lambda n: F.regexp_extract_all(text, F.lit(pattern), F.lit(n))
    between = F.transform(F.split(text, pattern, -1), F.length)
    pieces = F.arrays_zip(between.alias("between"), hits(0).alias("hit"), hits(group).alias("value"))
    nothing = F.array().cast(SPANS)

    def step(state: Column, piece: Column) -> Column:
        start = state["at"] + piece["between"]
        end = start + F.coalesce(F.length(piece["hit"]), F.lit(0))
        span = lambda s: F.struct((start + s["start"]).alias("start"), F.lit(kind).alias("kind"), (start + s["end"]).alias("end"))
        own = F.transform(stretches(piece["hit"], piece["value"]), span).cast(SPANS)
        return F.struct(end.alias("at"), F.concat(state["spans"], F.coalesce(own, nothing)).alias("spans"))

    start = F.struct(F.lit(0).alias("at"), nothing.alias("spans"))
    return F.when(text.rlike(pattern), F.aggregate(pieces, start, step, lambda state: state["spans"])).otherwise(nothing)


def _stretch(start: Column, end: Column) -> Column:
    return F.array(F.struct(start.alias("start"), end.alias("end"))).cast(STRETCHES)


def base_spans(text: Column) -> Column:
    """Spans (start, kind, end) of the known formats."""
    def whole(least: int):
        return lambda hit, value: F.when(F.length(value) >= least, _stretch(F.lit(0), F.length(hit)))

    return F.concat(*(
        _found(text, pattern, kind, group, whole(least))
        for kind, pattern, group, least in FORMATS
    ))


def random_spans(text: Column, ratios: list[float]) -> Column:
    """Spans of the stretches of long runs that look random to the character models.

    The ratios of a run are summed from left to right. The sum restarts when it is used up, or
    when it has fallen by MARGIN from a peak that makes a secret, which ends there. A secret
    reaches to the next separators, so that none of its first or last characters is left out.
    """
    model = F.split(F.lit(",".join(f"{x:.4f}" for x in ratios)), ",").cast("array<double>")

    def step(state: Column, pair: Column) -> Column:
        total = state["total"] + pair["ratio"]
        ends = (state["peak"] >= MARGIN) & (total <= state["peak"] - MARGIN)
        restarts = ends | (total <= 0)
        return F.struct(
            F.when(restarts, 0.0).otherwise(total).alias("total"),
            F.when(restarts, 0.0).otherwise(F.greatest(state["peak"], total)).alias("peak"),
            F.when(restarts, pair["at"] - 1).otherwise(state["start"]).alias("start"),
            F.when(restarts | (total > state["peak"]), pair["at"]).otherwise(state["end"]).alias("end"),
            F.when(ends, F.concat(state["found"], _stretch(state["start"], state["end"]))).otherwise(state["found"]).alias("found"),
        )

    def random(run: Column, _: Column) -> Column:
        pairs = F.transform(F.sequence(F.lit(2), F.length(run)), lambda at: F.struct(at.alias("at"), F.get(model, _pair(run, at)).alias("ratio")))
        start = F.struct(
            F.lit(0.0).alias("total"), F.lit(0.0).alias("peak"), F.lit(0).alias("start"), F.lit(1).alias("end"), F.array().cast(STRETCHES).alias("found")
        )
        found = F.aggregate(pairs, start, step, lambda s: F.when(
            s["peak"] >= MARGIN, F.concat(s["found"], _stretch(s["start"], s["end"]))
        ).otherwise(s["found"]))
        return F.aggregate(F.transform(found, lambda s: widened(run, s)), F.array().cast(STRETCHES), joined)

    def widened(run: Column, s: Column) -> Column:
        # Letters on from the first one; -1 where a separator comes first, which is then left out.
        letters = lambda text: F.length(F.regexp_extract(text, "^[A-Za-z0-9+]*", 0)) - 1
        before, after = F.reverse(F.substring(run, F.lit(1), s["start"] + 1)), F.substring(run, s["end"], F.length(run))
        more = F.when(s["end"] < F.length(run), letters(after)).otherwise(0)
        return F.struct((s["start"] - letters(before)).alias("start"), (s["end"] + more).alias("end"))

    def joined(before: Column, s: Column) -> Column:
        last = F.get(before, F.size(before) - 1)
        longer = F.concat(F.slice(before, F.lit(1), F.size(before) - 1), _stretch(last["start"], s["end"]))
        return F.when(last["end"] >= s["start"], longer).otherwise(F.concat(before, _stretch(s["start"], s["end"])))

    return _found(text, CANDIDATE, "random", 0, random)


def _blanked(text: Column, spans: Column) -> Column:
    """The text with spaces in place of the spans, so that all other positions stay."""
    def step(state: Column, span: Column) -> Column:
        start = F.greatest(state["at"], span["start"])
        gap = F.substring(text, state["at"] + 1, start - state["at"])
        blank = F.repeat(F.lit(" "), F.greatest(span["end"] - start, F.lit(0)))
        return F.struct(F.greatest(start, span["end"]).alias("at"), F.concat(state["out"], gap, blank).alias("out"))

    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))
    done = F.aggregate(spans, start, step, lambda s: F.concat(s["out"], F.substring(text, s["at"] + 1, F.length(text))))
    return F.when(F.size(spans) > 0, done).otherwise(text)


def _in_order(spans: Column) -> Column:
    """By start, then by kind: the known formats as listed, random runs last."""
    ranks = F.create_map(*(F.lit(x) for i, k in enumerate([*(f[0] for f in FORMATS), "random"]) for x in (k, i)))
    keyed = F.transform(spans, lambda s: F.struct(s["start"].alias("start"), ranks[s["kind"]].alias("rank"), s.alias("span")))
    return F.transform(F.sort_array(keyed), lambda s: s["span"])


def find_secrets(docs: DataFrame, ratios: list[float], text_col: str = "text", base: str = "base_spans", spans: str = "spans") -> DataFrame:
    """Add the spans of the known formats and all spans, each an array of (start, kind, end).

    Positions count characters from 0, the end is exclusive. Random runs are
    looked for in what the known formats leave of the text. A null text has no spans. Columns of the new names
    are replaced; all others pass unchanged.
    """
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    found = docs.withColumn(base, _in_order(base_spans(text)))
    return found.withColumn(spans, _in_order(F.concat(base, random_spans(_blanked(text, F.col(base)), ratios))))


def masked(text: Column, spans: Column, mask: str = MASK) -> Column:
    """The text with every span replaced; overlapping spans are replaced once."""
    def step(state: Column, span: Column) -> Column:
        gap = F.substring(text, state["at"] + 1, span["start"] - state["at"])
        out = F.when(span["start"] >= state["at"], F.concat(state["out"], gap, F.lit(mask))).otherwise(state["out"])
        return F.struct(F.greatest(state["at"], span["end"]).alias("at"), out.alias("out"))

    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))
    done = F.aggregate(spans, start, step, lambda s: F.concat(s["out"], F.substring(text, s["at"] + 1, F.length(text))))
    return F.when(F.size(spans) > 0, done).otherwise(text)


def labelled_strings(docs: DataFrame, text_col: str = "text", rows: int = 2000) -> DataFrame:
    """Labelled strings to train on, from about `rows` documents chosen by their text's hash.

    Ordinary strings are the words of the texts outside known secrets, also run together as in
    the names of a program. Random strings are the texts' digests, written as such strings
    usually are; each form has a digest of its own, so that no pair of characters counts twice.
    """
    texts = docs.select(F.col(text_col).cast("string").alias("body")).where("length(body) > 0")
    share = 1_000_000 * rows / max(texts.count(), 1)
    chosen = texts.where(F.pmod(F.xxhash64("body"), F.lit(1_000_000)) < share)
    digest = F.sha2(F.col("body").cast("binary"), 256)
    coded = lambda form: F.base64(F.unhex(F.sha2(F.concat(digest, F.lit(form)).cast("binary"), 256)))
    forms = F.array(digest, coded("standard"), F.translate(coded("url"), "+/", "-_"), F.upper(F.substring(coded("upper"), 1, 30)))
    random = chosen.select(F.explode(forms).alias("value"), F.lit(True).alias("random"))
    clean = masked(F.col("body"), _in_order(base_spans(F.col("body"))), " ")
    words = F.regexp_extract_all(clean, F.lit("[A-Za-z0-9+/_=-]{4,}"), F.lit(0))
    together = F.regexp_extract_all(clean, F.lit("(?:[A-Za-z0-9]+[^A-Za-z0-9]+){1,4}"), F.lit(0))
    written = lambda change, mark: F.transform(together, lambda few: F.regexp_replace(change(few), "[^A-Za-z0-9]+", mark))
    names = [written(F.initcap, ""), written(F.upper, "_"), written(F.lower, "/")]
    ordinary = chosen.select(F.explode(F.concat(words, *names)).alias("value"), F.lit(False).alias("random"))
    return random.unionByName(ordinary)
