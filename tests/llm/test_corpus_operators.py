"""Corpus operators on small made-up tables, against brute force, exact round trips or known answers."""

from __future__ import annotations

import re
import string
import tracemalloc
from math import lgamma, log, pi
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from shoplens.llm import byte_bpe, context_trees, host_rules, language, line_quality, mixing, near_duplicates
from shoplens.llm import queries, secrets, toxicity, weighted_sampling
from shoplens.llm.components import connected_components

SCHEMA = "doc_id long, text string, lang string, source string, score double, kept string"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def prose(seed: int, words: int, syllables: str = "ba ko ri te mu sa ni lo") -> str:
    """Invented text in an invented language."""
    r = Random(seed)
    parts = syllables.split()
    return " ".join("".join(r.choices(parts, k=r.randint(1, 4))) for _ in range(words))


@pytest.fixture(scope="module")
def docs(spark):
    """Made-up documents: copies, near copies, empty, null and odd texts, one very long, a hot source."""
    base = prose(1, 200)
    texts = [base, base.upper(), base.replace(" ", "  ", 1), " ".join(base.split()[:-2] + ["zz", "yy"]), None, "", " \n\t", "one", "one",
             prose(2, 30_000), "a b c d", "naïve “quotes” 日本語   x\x1c \x00 end ", prose(3, 40), prose(4, 300)]
    texts += [prose(100 + i, 60) for i in range(20)]
    rows = [(10 * i + 3, t, None if i % 7 == 0 else "xx", None if i % 5 == 0 else ("hot" if i % 2 else f"s{i % 3}"), 1.5, "clash") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def texts_of(docs) -> dict:
    return {r.doc_id: r.text for r in docs.collect()}


@pytest.mark.parametrize("percent", [80, 85])
def test_near_duplicates_equal_brute_force(docs, nothing, percent):
    texts = texts_of(docs)
    sets = {}
    for i, text in texts.items():
        w = WORD.findall(re.sub("[A-Z]", lambda m: m.group().lower(), text or ""))
        sets[i] = {tuple(w[k : k + 5]) for k in range(max(len(w) - 4, 1))} if w else set()
    smallest = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                    smallest[a] = min(smallest[a], smallest[b])
    found = {r.doc_id: r for r in near_duplicates.near_duplicates(docs, percent=percent).collect()}
    assert {i: (r.n_shingles, r.component_id, r.kept) for i, r in found.items()} == {
        i: (len(sets[i]), smallest[i], smallest[i] == i) for i in sets
    }
    assert near_duplicates.near_duplicates(nothing).count() == 0


def test_corpus_drops_copies_that_are_83_percent_alike(spark, scratch_dir):
    words = prose(6, 100).split()
    rows = [(1, " ".join(words)), (2, " ".join(words[:-9] + [f"other{i}" for i in range(9)]))]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    assert [r.doc_id for r in corpus_pipeline.drop_near_duplicates(spark, table, scratch_dir).collect()] == [1]
    table.write.parquet(f"{scratch_dir}/documents.parquet")
    assert queries.document_components(spark, scratch_dir).where("kept").count() == 2


def test_each_pair_is_compared_once(spark):
    sketches = spark.createDataFrame([(i, bytes([i // 2]) * near_duplicates.HASHES) for i in range(4)], "rep long, sketch binary")
    pairs = spark.createDataFrame([(0, 1), (1, 2), (2, 3)], "a long, b long")
    found = near_duplicates.plausible_pairs(pairs, sketches)
    assert found._jdf.queryExecution().optimizedPlan().toString().count("ArrowEvalPython") == 1
    assert sorted(found.collect()) == [(0, 1, near_duplicates.HASHES), (2, 3, near_duplicates.HASHES)]


def test_shingles_of_many_texts_take_little_memory():
    texts = pa.array([" ".join(f"{i}w{j}" for j in range(200)) for i in range(1000)])
    near_duplicates.shingles(texts[:1])
    tracemalloc.start()
    try:
        sets = near_duplicates.shingles(texts)
        most = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert [len(s) for s in sets] == [196] * 1000
    assert most < sum(s.nbytes for s in sets) + 8_000_000


def test_near_copies_in_one_bucket_are_all_linked(spark):
    """Many copies of one text, each with its own edits: a group that no single pivot links."""
    base = prose(5, 120).split()
    rows = []
    for i in range(150):
        words = list(base)
        words[Random(i).randrange(5, 115)] = f"edit{i}"
        rows.append((i, " ".join(words)))
    found = near_duplicates.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"))
    assert found.where("component_id = 0").count() == 150 and found.where("kept").count() == 1


def test_a_chain_of_edits_is_linked_as_by_brute_force(spark):
    """Each text changes a few more words than the one before: far ones are linked only through those between."""
    words, rows = prose(7, 150).split(), []
    for i in range(120):
        if i % 40:
            at = Random(i).randrange(0, 140)
            words[at : at + 3] = [f"new{i}x", f"new{i}y", f"new{i}z"]
        rows.append((i * 37 % 1000, " ".join(words)))
    sets = {i: {tuple(t.split()[k : k + 5]) for k in range(len(t.split()) - 4)} for i, t in rows}
    smallest = {i: i for i in sets}
    for _ in range(40):
        for a in sets:
            for b in sets:
                if 100 * len(sets[a] & sets[b]) >= 90 * len(sets[a] | sets[b]):
                    smallest[a] = smallest[b] = min(smallest[a], smallest[b])
    found = near_duplicates.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), percent=90)
    assert {r.doc_id: r.component_id for r in found.collect()} == smallest


def test_corpus_keeps_the_training_order(spark, docs, scratch_dir):
    mixed = mixing.mixed(docs.repartition(5))
    mixed.write.parquet(f"{scratch_dir}/mixed")
    tokens = corpus_pipeline.tokenize(spark, spark.read.parquet(f"{scratch_dir}/mixed"), scratch_dir)
    assert [r.doc_id for r in tokens.orderBy("position").collect()] == [r.doc_id for r in mixed.collect()]
    assert corpus_pipeline.tokenize(spark, docs, scratch_dir).where("position is not null").count() == 0


def test_components_of_a_chain_and_a_star(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, 100 + i) for i in range(30)] + [(7, 7), (None, 3)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {**{i: 0 for i in range(41)}, **{100 + i: 100 for i in range(30)}}


def test_tokens_match_tiktoken_and_decode_to_the_text(spark, docs):
    import tiktoken

    tokens = byte_bpe.read_ranks()
    reference = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks={t: i for i, t in enumerate(tokens)}, special_tokens={})
    ids = docs.select("text", byte_bpe.encode(spark, F.col("text"), tokens).alias("ids"))
    for row in ids.withColumn("back", byte_bpe.decode(spark, F.col("ids"), tokens)).collect():
        assert row.ids == reference.encode_ordinary(row.text or "")
        assert bytes(row.back).decode() == (row.text or "")


def test_language_model_prefers_its_own_kind_of_text(spark, docs, nothing):
    learns = F.col("doc_id") % 4 != 1
    found = {r.doc_id: r for r in context_trees.language_model_scores(docs, learns).collect()}
    texts = texts_of(docs)
    lower = {i: [w.translate(str.maketrans(string.ascii_uppercase, string.ascii_lowercase)) for w in WORD.findall(t or "")] + [None] for i, t in texts.items()}
    training = [w for i in lower if i % 4 != 1 for w in lower[i]]
    counts, n, v = {w: training.count(w) for w in set(lower[13] + lower[33])}, len(training), len(set(training))
    for i in (13, 33):
        expected = sum(np.log10((counts[w] + 0.1) / (n + 0.1 * (v + 1))) for w in lower[i])
        assert found[i].base_score == pytest.approx(expected)
        assert found[i].n_tokens == len(lower[i]) and found[i].train_tokens == n
        assert found[i].n_known == sum(counts[w] > 0 for w in lower[i])
    assert all(r.score < 0 for r in found.values()) and found[43].score == found[53].score
    likely, unlikely = found[123], found[113]
    assert likely.score / len(texts[123]) > unlikely.score / len(texts[113]) * 0.9
    assert context_trees.language_model_scores(nothing, learns).count() == 0


def test_context_trees_count_every_node(spark, monkeypatch):
    """Scores equal brute force over all nodes, also when tasks receive few of them."""
    monkeypatch.setattr(context_trees, "SLOT_BITS", 6)
    texts = [prose(i, 12) for i in range(6)] + ["Quite another text", ""]
    learnt, depths = texts[:5], range(context_trees.DEPTH + 1)

    def decisions(text):
        data = b"\xff" * context_trees.DEPTH + text.lower().encode() + b"\xff"
        for i in range(context_trees.DEPTH, len(data)):
            for k in range(8):
                yield [(data[i - d : i], (data[i] | 256) >> (8 - k)) for d in depths], data[i] >> (7 - k) & 1

    counts, below = {}, {}
    for text in learnt:
        for path, bit in decisions(text):
            for d in depths:
                counts.setdefault(path[d], [0, 0])[bit] += 1
                below.setdefault(path[d], set()).update(path[d + 1 : d + 2])

    def weighed(node):
        """The node's own and its weighted log probability."""
        a, b = counts[node]
        own = lgamma(a + 0.5) + lgamma(b + 0.5) - lgamma(a + b + 1) - log(pi)
        return own, np.logaddexp(own, sum(weighed(c)[1] for c in below[node])) - log(2) if below[node] else own

    weights = {node: np.exp(own - log(2) - both) if below[node] else 1.0 for node in counts for own, both in [weighed(node)]}

    def score(text):
        total = 0
        for path, bit in decisions(text):
            chance, rest, last = 0, 1, 0.5
            for node in filter(counts.get, path):
                last = (counts[node][1] + 0.5) / (sum(counts[node]) + 1)
                chance, rest = chance + rest * weights[node] * last, rest * (1 - weights[node])
            chance += rest * last
            total += np.log10(chance if bit else 1 - chance)
        return total

    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r.score for r in context_trees.language_model_scores(table, F.col("doc_id") < len(learnt)).collect()}
    assert found == {i: pytest.approx(score(text), rel=1e-5) for i, text in enumerate(texts)}


def test_fingerprints_estimate_weighted_similarity(docs):
    one, other = prose(8, 300).split(), prose(9, 300).split()
    mixed = " ".join(one[:200] + other[:100])
    marks = weighted_sampling._fingerprints(pa.array([" ".join(one), mixed, " ".join(other), " ".join(one), None, ""]))
    near = weighted_sampling._likeness(pa.array([marks[0].as_py()] * 3), marks.slice(1, 3)).to_pylist()
    assert abs(near[0] - 0.5) < 0.2 and near[1] < 0.1 and near[2] == 1
    assert marks[4] == marks[5]


@pytest.mark.parametrize("terms, sets", [(30, 60), (1000, 60), (20_000, 30), (300_000, 20)])
def test_fingerprints_agree_as_often_as_weights_do(terms, sets):
    """Weights of 1 to 3 against others: the share of equal samples is the generalised Jaccard similarity."""
    r, near, true = np.random.default_rng(terms), [], []
    for _ in range(sets):
        names = r.integers(0, 1 << 63, terms).astype(np.uint64)
        a, b = r.choice([1, 2, 3], terms), r.choice([1, 1, 4], terms)
        near.append(np.mean(weighted_sampling.sample(names, a) == weighted_sampling.sample(names, b)))
        true.append(np.minimum(a, b).sum() / np.maximum(a, b).sum())
    assert abs(np.mean(near) - np.mean(true)) < 0.03


def test_next_row_in_order_of_id(docs, nothing):
    texts = texts_of(docs)
    order = sorted(texts)
    found = {r.doc_id: r.after for r in weighted_sampling.with_next(docs, "doc_id", {"after": "text"}).collect()}
    assert found == {i: texts[order[(k + 1) % len(order)]] for k, i in enumerate(order)}
    assert weighted_sampling.with_next(nothing, "doc_id", {"after": "text"}).count() == 0


def test_secrets_by_pattern_and_by_character_models(spark, docs, nothing):
    """The credentials are made up for this test."""
    hidden = "q7Xv2LkP9sTz4RbWm8YdJ3nF"
    rows = [(1, f'ñ token = "abcdef12" and {hidden} end'), (2, "secret:token:abcdefg AKIA" + "B7" * 9), (3, None), (4, "0123456789abcdef0123456789 internationalisation2024report")]
    made_up = spark.createDataFrame(rows, "doc_id long, text string")
    ratios = secrets.train(secrets.labelled_strings(docs))
    found = {r.doc_id: r for r in secrets.find_secrets(made_up, ratios).withColumn("clean", secrets.masked(F.col("text"), F.col("spans"))).collect()}
    assert [tuple(s) for s in found[1].spans] == [(2, "assign", 19), (25, "random", 49)]
    assert found[1].clean == 'ñ [secret]" and [secret] end'
    assert [s.kind for s in found[2].spans] == ["access"] and found[3].spans == [] and found[3].clean is None
    assert [s.kind for s in found[4].base_spans] == ["hex"]
    assert secrets.train(secrets.labelled_strings(nothing)) == [0.0] * secrets.WIDTH**2


def test_secrets_inside_longer_runs(spark):
    """The credentials are made up for this test."""
    key, other, path = "q7Xv2LkP9sTz4RbWm8YdJ3nF", "Zk4Wq8TnB6vLx2RsD9yHc5Gm", "korite/musani/bako/loteri/sanimu/korimusa/tebalo/nisako/rimute/baloni"
    rows = [(1, f"see {path}/{key} now"), (2, f"{key}/{path}/{path}/{other}"), (3, f"{path}/2024/{path}")]
    paths = spark.createDataFrame([(f"{prose(i, 15)} {1990 + i % 40} {prose(-i, 15)}".replace(" ", "/"),) for i in range(1000)], "text string")
    ratios = secrets.train(secrets.labelled_strings(paths))
    found = secrets.find_secrets(spark.createDataFrame(rows, "doc_id long, text string"), ratios)
    clean = {r.doc_id: r.clean for r in found.select("doc_id", secrets.masked(F.col("text"), F.col("spans")).alias("clean")).collect()}
    assert clean == {1: f"see {path}/[secret] now", 2: f"[secret]/{path}/{path}/[secret]", 3: rows[2][1]}


def test_short_keys_are_found_and_names_are_not(spark, docs):
    """The keys are made up for this test."""
    r = Random(3)
    rows = [(n, "key " + "".join(r.choices(string.ascii_letters + string.digits, k=n)) + " end") for n in (12, 16, 19, 24) for _ in range(100)]
    names = ["korite_musani_bako_loteri", "KoriteMusaniBakoLoteri", "musani/bako/loteri/sanimu", "korimusatebalonisako"]
    rows += [(0, name) for name in names]
    ratios = secrets.train(secrets.labelled_strings(docs))
    found = secrets.find_secrets(spark.createDataFrame(rows, "doc_id long, text string"), ratios)
    found = {x.doc_id: x.n for x in found.groupBy("doc_id").agg(F.count_if(F.size("spans") > 0).alias("n")).collect()}
    assert found.pop(0) == 0 and min(found.values()) >= 90


def test_secret_beside_a_known_format(spark, docs):
    """The credentials are made up for this test."""
    access, key = "AKIA" + "B7" * 8, "q7Xv2LkP9sTz4RbWm8YdJ3nFhG5cVt1KxQ6pZw0B"
    made_up = spark.createDataFrame([(1, f"ñ {access}/{key} end")], "doc_id long, text string")
    found = secrets.find_secrets(made_up, secrets.train(secrets.labelled_strings(docs))).first()
    assert [tuple(s) for s in found.spans] == [(2, "access", 22), (23, "random", 63)]


def test_mix_reaches_its_targets(docs, nothing):
    plan = mixing.mixing_plan(docs).collect()
    total = sum(r.size for r in plan)
    by_source = {}
    for r in plan:
        taken = sum(c.words for c in r.copies)
        assert taken <= 3 * r.size and all(0 <= c.position <= 1 for c in r.copies)
        by_source.setdefault(r.source, [r.target, 0])[1] += taken
    assert sum(target for target, _ in by_source.values()) == pytest.approx(total)
    assert all(abs(target - taken) <= 1 for target, taken in by_source.values())
    mixed = mixing.mixed(docs)
    assert mixed.columns == docs.columns
    texts, got, largest = texts_of(docs), {}, {}
    for r in docs.collect():
        largest[r.source] = max(largest.get(r.source, 0), len(WORD.findall(r.text or "")))
    for r in mixed.collect():
        assert r.text == texts[r.doc_id]
        got[r.source] = got.get(r.source, 0) + len(WORD.findall(r.text))
    assert all(abs(got.get(source, 0) - target) <= largest[source] / 2 + 1 for source, (target, _) in by_source.items())
    assert mixing.mixing_plan(nothing).count() == 0


def test_mix_is_sorted_by_training_position(spark, docs):
    plan = mixing.mixing_plan(docs.repartition(5)).collect()
    copies = sorted((c.start, c.words, c.position, r.source or "") for r in plan for c in r.copies)
    assert [c[2] for c in copies] == sorted(c[2] for c in copies)
    assert [c[0] for c in copies] == [sum(c[1] for c in copies[:i]) for i in range(len(copies))]
    assert all([c.start for c in r.copies] == sorted(c.start for c in r.copies) for r in plan)
    # Sources alternate instead of following one another.
    assert sum(a[3] != b[3] for a, b in zip(copies, copies[1:])) > 2 * len({c[3] for c in copies})
    again = mixing.mixing_plan(docs.repartition(3)).collect()
    assert sorted((r.id, r.copies) for r in again) == sorted((r.id, r.copies) for r in plan)


def test_rules_equal_brute_force(docs, nothing):
    texts = texts_of(docs)
    for r in host_rules.apply_rules(docs).collect():
        words = WORD.findall(texts[r.doc_id] or "")
        windows = list(zip(words, words[1:], words[2:]))
        covered = {k + d for k, w in enumerate(windows) if windows.count(w) > 1 for d in range(3)} if len(words) < 1000 else None
        assert r.n_words == len(words) and r.word_chars == sum(map(len, words))
        assert covered is None or r.n_repeat_words == len(covered)
        assert not (r.kept and r.base_failed)
    assert host_rules.apply_rules(nothing).count() == 0


def test_a_bad_host_is_rejected_and_a_small_one_is_not(spark):
    rows = [("bad", True)] * 95 + [("bad", False)] * 5 + [("small", True)] + [(f"h{i}", i % 10 == 0 and k < 3) for i in range(30) for k in range(30)]
    found = {r.host: r for r in host_rules.host_verdicts(spark.createDataFrame(rows, "host string, failed boolean")).collect()}
    assert not found["bad"].host_kept and found["small"].host_kept and found["h1"].host_kept


def test_classifiers_on_held_out_rows(spark, nothing):
    """Invented languages, an invented insult and symbol-ridden lines."""
    rows, labels = [], []
    for i in range(400):
        toxic, good, lang = i % 4 == 0, i % 3 != 0, ("xx", "yy")[i % 2]
        text = prose(i, 80, "ba ko ri te mu" if lang == "xx" else "zul ven pry dax hom")
        if toxic:
            text = text.replace(" ", " grumpf ", 3)
        if not good:
            text = "\n".join(" ".join(w + "#$*" for w in line) for line in np.array_split(text.split(), 5))
        rows.append((i, text, lang))
        labels.append((i, int(toxic), int(good)))
    table = spark.createDataFrame(rows + [(1000, None, None), (1001, "", "xx"), (1002, "123 !", "yy")], "doc_id long, text string, lang string")
    marks = spark.createDataFrame(labels, "doc_id long, toxic int, quality int")
    known = F.col("doc_id") < 300
    weights = toxicity.train(table, marks.where(known))
    field = line_quality.train(table, marks.where(known))
    dictionaries = language.train(table.where(known))
    scored = table.select(
        "*", toxicity.toxicity(table, weights).alias("t"), line_quality.line_quality(table, field).alias("q"), language.classify(table, dictionaries).alias("l")
    ).join(marks, "doc_id", "left")
    found = scored.where(~known).collect()
    assert np.mean([(r.t >= 0.7) == r.toxic for r in found if r.doc_id < 1000]) > 0.95
    assert np.mean([(r.q.score >= 0.7) == r.quality for r in found if r.doc_id < 1000]) > 0.95
    assert np.mean([r.l.best == r.lang for r in found if r.doc_id < 1000]) > 0.95
    assert {r.l.best for r in found if r.doc_id in (1000, 1001, 1002)} == {"und"}
    assert all(0 <= x <= 1 for r in found for x in (r.t, r.q.score, r.l.score))
    none = marks.where("false")
    assert set(table.select(toxicity.toxicity(table, toxicity.train(nothing, none))).distinct().first()) == {0.5}
    assert language.train(nothing) == {} and not line_quality.train(nothing, none)[1].any()
