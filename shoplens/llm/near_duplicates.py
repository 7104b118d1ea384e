"""Near-duplicate documents: MinHash banding, Bayesian pruning, exact confirmation.

1. Each text becomes the set of its 5-word shingles, and a signature of minimum hashes.
   Texts with the same set form one class, so thousands of copies cost as much as one.
2. Classes that agree on all rows of a band share a bucket. Within a bucket each class is
   paired with the smallest and the largest id. These are mostly the same in all buckets of a
   group, so the number of pairs follows the number of rows.
3. A pair's signatures are compared batch by batch. It is dropped as soon as the posterior
   probability of reaching the threshold falls below `miss`.
4. Surviving pairs are confirmed on their full shingle sets, and links joined to components.
5. Members of a larger bucket that are still apart are compared with all others of that
   bucket, in blocks of bounded size, so the pivots lose no link. Tasks confirm links on the
   full sets and return only those that join two components, so their output follows the
   number of members, not of pairs.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.llm import text as tx
from shoplens.llm.components import connected_components
from shoplens.llm.storage import saved

SHINGLE_WORDS = 5
THRESHOLD_PERCENT = 80
# A pair at the threshold shares no band with a probability of (1 - 0.8 ** 5) ** 24, below MISS.
BANDS, ROWS = 24, 5
# Hash functions in a signature; the first ones make up the bands.
HASHES = 256
BATCH = 32
MISS = 1e-4
# Members of a bucket that a task compares with as many others.
BLOCK = 2048

_RNG = np.random.default_rng(11)
_MULTIPLY = _RNG.integers(0, 1 << 31, HASHES, dtype=np.uint32) * 2 + 1
_ADD = _RNG.integers(0, 1 << 32, HASHES, dtype=np.uint32)


def shingles(texts: pa.Array) -> list[np.ndarray]:
    """The distinct shingle hashes of each text, sorted; a text without words has none."""
    out = []
    for part in tx.chunks(texts):
        grams, first = tx.word_ngrams(tx.words(*tx.utf8(part)), SHINGLE_WORDS, whole_if_short=True)
        for i in range(len(part)):
            own = np.sort(grams[first[i] : first[i + 1]])
            out.append(own[np.concatenate([[True], own[1:] != own[:-1]])] if len(own) else own)
    return out


def _signature(own: np.ndarray) -> np.ndarray:
    """Minimum of each hash function over a set; long sets are handled piece by piece."""
    low = (own ^ (own >> np.uint64(32))).astype(np.uint32)
    best = np.full(HASHES, 0xFFFFFFFF, np.uint32)
    for at in range(0, len(low), 4096):
        h = low[None, at : at + 4096] * _MULTIPLY[:, None]
        h += _ADD[:, None]
        np.minimum(best, h.min(axis=1), out=best)
    return best


SKETCH = "n_shingles long, set_a long, set_b long, bands array<long>, sketch binary"


def _sketch(texts: pa.Array) -> pa.Array:
    sets = shingles(texts)
    signatures = np.array([_signature(s) for s in sets], np.uint32).reshape(-1, HASHES)
    keys = np.zeros((len(sets), BANDS), np.uint64) + np.arange(BANDS, dtype=np.uint64)
    for k in range(ROWS):
        keys = tx.mix(keys * np.uint64(31) + signatures[:, k : BANDS * ROWS : ROWS])
    offsets = np.arange(len(sets) + 1, dtype=np.int32) * BANDS
    low = (signatures * np.uint32(0x9E3779B1) >> np.uint32(24)).astype(np.uint8)
    return pa.StructArray.from_arrays(
        [
            pa.array([len(s) for s in sets], pa.int64()),
            pa.array([int(tx.mix(s).sum(dtype=np.uint64).view(np.int64)) for s in sets], pa.int64()),
            pa.array([int(tx.mix(~s).sum(dtype=np.uint64).view(np.int64)) for s in sets], pa.int64()),
            pa.ListArray.from_arrays(offsets, keys.view(np.int64).ravel()),
            pa.array([x.tobytes() for x in low], pa.binary()),
        ],
        ["n_shingles", "set_a", "set_b", "bands", "sketch"],
    )


def _shingle_array(texts: pa.Array) -> pa.Array:
    sets = shingles(texts)
    offsets = np.concatenate([[0], np.cumsum([len(s) for s in sets], dtype=np.int64)]).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, np.concatenate([*sets, np.zeros(0, np.uint64)]).view(np.int64))


@lru_cache
def least_agreement(percent: int, miss: float, size: int = HASHES, batch: int = BATCH) -> dict[int, int]:
    """After each batch of compared hashes, the fewest agreeing ones with which a pair goes on.

    With a uniform prior the posterior of the similarity after m of n agreements is
    Beta(m + 1, n - m + 1); a pair ends when its mass above the threshold is under `miss`.
    """
    grid = (np.arange(20_000) + 0.5) / 20_000
    out = {}
    for n in range(batch, size + 1, batch):
        for m in range(n + 1):
            log = m * np.log(grid) + (n - m) * np.log1p(-grid)
            density = np.exp(log - log.max())
            if density[grid >= percent / 100].sum() >= miss * density.sum():
                out[n] = m
                break
    return out


def plausible(a: np.ndarray, b: np.ndarray, percent: int, miss: float) -> np.ndarray:
    """Agreeing hashes of each row pair of two signature tables, or -1 where the pair was pruned."""
    going, agree = np.arange(len(a)), np.zeros(len(a), np.int32)
    at = 0
    for n, least in least_agreement(percent, miss).items():
        agree[going] += (a[going, at:n] == b[going, at:n]).sum(axis=1)
        low = agree[going] < least
        agree[going[low]] = -1
        going, at = going[~low], n
    return agree


def _table(sketches: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(sketches.to_pylist()), np.uint8).reshape(len(sketches), -1)


def _agreement(percent: int, miss: float, a: Column, b: Column) -> Column:
    def compare(x: pa.Array, y: pa.Array) -> pa.Array:
        return pa.array(plausible(_table(x), _table(y), percent, miss) if len(x) else [], pa.int32())

    # Spark would move a filter on a deterministic result below it, and compare each pair twice.
    return F.arrow_udf(compare, "int").asNondeterministic()(a, b)


def plausible_pairs(pairs: DataFrame, sketches: DataFrame, percent: int = THRESHOLD_PERCENT, miss: float = MISS) -> DataFrame:
    """The pairs (a, b) that are not pruned, with their number of agreeing hashes; `sketches` has (rep, sketch)."""
    both = pairs.join(sketches.toDF("a", "x"), "a").join(sketches.toDF("b", "y"), "b")
    return both.select("a", "b", _agreement(percent, miss, F.col("x"), F.col("y")).alias("agree")).where("agree >= 0")


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose full sets reach the threshold."""
    left = sets.select(F.col("rep").alias("a"), F.col("shingles").alias("x"))
    right = sets.select(F.col("rep").alias("b"), F.col("shingles").alias("y"))
    common = F.size(F.array_intersect("x", "y"))
    union = F.size("x") + F.size("y") - common
    return pairs.join(left, "a").join(right, "b").where(100 * common >= percent * union).select("a", "b")


def _merged(components: DataFrame, links: DataFrame) -> DataFrame:
    """The components after more links (a, b)."""
    return connected_components(components.select(F.col("node").alias("a"), F.col("component").alias("b")).unionByName(links))


def _labelled(reps: DataFrame, components: DataFrame, column: str, label: str) -> DataFrame:
    """Add each class's component so far, its own id where it has no link."""
    found = components.select(F.col("node").alias(column), F.col("component").alias("_found"))
    return reps.join(found, column, "left").withColumn(label, F.coalesce("_found", column)).drop("_found")


def _joining_links(rows: pa.Table, percent: int, miss: float) -> pa.Table:
    """Links between the members that ask and the others of a block, one for each join of components.

    A pair that shares several buckets is compared in the first of them alone.
    """
    column = lambda name: rows.column(name).combine_chunks()
    reps, asks, key = column("rep").to_numpy(), column("asks").to_numpy(zero_copy_only=False), column("key")[0].as_py()
    bands = column("bands").flatten().to_numpy().reshape(len(rows), BANDS)
    sketches, sets = _table(column("sketch")), column("shingles")
    _, component = np.unique(column("component").to_numpy(), return_inverse=True)
    group = np.arange(component.max() + 1)
    asked, links = np.flatnonzero(~asks), []
    for one in np.flatnonzero(asks):
        others = asked[group[component[asked]] != group[component[one]]]
        if not len(others):
            continue
        first = (bands[others] == bands[one]).argmax(axis=1)
        others = others[bands[one][first] == key]
        agree = plausible(sketches[others], np.broadcast_to(sketches[one], (len(others), HASHES)), percent, miss)
        own = sets[one].values.to_numpy()
        for k in np.argsort(-agree, kind="stable")[: np.count_nonzero(agree >= 0)]:
            other = others[k]
            if group[component[other]] != group[component[one]]:
                theirs = sets[other].values.to_numpy()
                common = np.count_nonzero(own[np.minimum(np.searchsorted(own, theirs), len(own) - 1)] == theirs)
                if 100 * common >= percent * (len(own) + len(theirs) - common):
                    links.append((reps[one], reps[other]))
                    group[group == group[component[other]]] = group[component[one]]
    ends = np.array(links, np.int64).reshape(-1, 2)
    return pa.table({"a": ends.min(axis=1), "b": ends.max(axis=1)})


def _still_apart(members: DataFrame, classes: DataFrame, sets: DataFrame, percent: int, miss: float) -> DataFrame:
    """Links (a, b) between members of a bucket that are in different components.

    `members` has (key, rep, component). Members outside the bucket's largest component meet
    all members, both sides in blocks of about BLOCK rows.
    """
    sizes = members.groupBy("key", "component").agg(F.count("*").alias("size"))
    buckets = sizes.groupBy("key").agg(
        F.max(F.struct("size", "component"))["component"].alias("main"), F.sum("size").alias("n"),
        (F.sum("size") - F.max("size")).alias("others"),
    ).where("others > 0")
    rows = saved(members.join(buckets, "key"), "mixed-buckets")
    blocks = lambda count: F.ceil(F.col(count) / BLOCK).cast("int")
    own = lambda count: F.pmod(F.xxhash64("rep"), blocks(count)).cast("int")
    every = lambda count: F.explode(F.sequence(F.lit(0), blocks(count) - 1))
    asking = rows.where("component <> main").select("key", "rep", "component", own("others").alias("i"), every("n").alias("j"), F.lit(True).alias("asks"))
    asked = rows.select("key", "rep", "component", every("others").alias("i"), own("n").alias("j"), F.lit(False).alias("asks"))
    full = asking.unionByName(asked).join(classes, "rep").join(sets, "rep")
    compare = lambda table: _joining_links(table, percent, miss)
    return full.groupBy("key", "i", "j").applyInArrow(compare, "a long, b long")


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
    percent: int = THRESHOLD_PERCENT, miss: float = MISS,
) -> DataFrame:
    """Group documents whose 5-word shingle sets have a Jaccard similarity of `percent` % or more.

    Returns one row per input row: the id, n_shingles (size of the set), component_id (the
    smallest id that links reach) and kept (true for that document alone). A-Z count as
    a-z. A text of one to four words is one shingle; a null or empty text, or one without
    words, has none and is linked with nothing. A row without an id is kept and has no
    component; rows that repeat an id are the same document. Other columns are not read.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("body"))
    sketches = saved(texts.select("id", F.arrow_udf(_sketch, SKETCH)("body").alias("s")).select("id", "s.*"), "sketches")
    same = ["n_shingles", "set_a", "set_b"]
    reps = sketches.where("n_shingles > 0 and id is not null").groupBy(*same).agg(F.min("id").alias("rep"))
    classes = saved(
        sketches.join(reps, same).where("id = rep").dropDuplicates(["rep"]).select("rep", "bands", "sketch"), "classes"
    )
    bands = classes.select("rep", F.explode("bands").alias("key"))
    buckets = bands.groupBy("key").agg(
        F.count("*").alias("n"), F.min("rep").alias("least"), F.max("rep").alias("most")
    ).where("n > 1")
    members = saved(bands.join(buckets, "key"), "buckets")
    pairs = (
        members.select("rep", F.explode(F.array("least", "most")).alias("pivot")).where("rep <> pivot")
        .select(F.least("rep", "pivot").alias("a"), F.greatest("rep", "pivot").alias("b")).distinct()
    )
    compared = saved(plausible_pairs(pairs, classes.select("rep", "sketch"), percent, miss), "candidates")
    # Texts are read again only for pairs that survived, and for members of larger buckets.
    ends = compared.select(F.explode(F.array("a", "b")).alias("id"))
    # Their ids are saved first, so that Spark knows the size and shuffles no texts for a small table.
    needed = saved(ends.unionByName(members.where("n > 3").select(F.col("rep").alias("id"))).distinct(), "needed")
    sets = saved(
        texts.join(needed, "id", "left_semi").select(F.col("id").alias("rep"), F.arrow_udf(_shingle_array, "array<long>")("body").alias("shingles"))
        .dropDuplicates(["rep"]), "shingle-sets",
    )
    best = compared.groupBy("b").agg(F.max_by("a", "agree").alias("a")).select("a", "b")
    links = saved(_confirmed(best, sets, percent), "links")
    components = connected_components(links)

    def joined(more: DataFrame) -> None:
        """Confirm those of the pairs whose ends are still apart, and add the links."""
        nonlocal components
        both = _labelled(_labelled(more.distinct(), components, "a", "ca"), components, "b", "cb")
        new = saved(_confirmed(both.where("ca <> cb").select("a", "b"), sets, percent), "links")
        if not new.isEmpty():
            components = _merged(components, new)

    joined(compared.select("a", "b"))
    grouped = _labelled(members.where("n > 3").select("key", "rep"), components, "rep", "component")
    more = saved(_still_apart(grouped, classes, sets, percent, miss), "apart")
    if not more.isEmpty():
        components = _merged(components, more)
    named = _labelled(reps, components, "rep", "component")
    return sketches.select("id", *same).join(named, same, "left").select(
        F.col("id").alias(id_col), "n_shingles", F.coalesce("component", "id").alias("component_id"),
        F.coalesce(F.col("id") == F.coalesce("component", "id"), F.lit(True)).alias("kept"),
    )
