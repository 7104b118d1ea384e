"""The corpus jobs as functions of (spark, folder), over the folder's whole `documents` table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm import byte_bpe, language, line_quality, piece_bpe, toxicity
from shoplens.llm.context_trees import language_model_scores
from shoplens.llm.host_rules import apply_rules
from shoplens.llm.mixing import mixing_plan
from shoplens.llm.near_duplicates import near_duplicates
from shoplens.llm.secrets import find_secrets, labelled_strings
from shoplens.llm.secrets import train as train_characters
from shoplens.llm.storage import saved
from shoplens.llm.weighted_sampling import fingerprint, likeness, with_next


def _documents(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(f"{path.rstrip('/')}/documents.parquet")


def _held_out(folds: int, fold: int) -> Column:
    """Whether a document's id falls into the fold that no model learns from."""
    return F.crc32(F.col("doc_id").cast("string")) % folds == fold


def document_components(spark: SparkSession, path: str) -> DataFrame:
    """Groups of documents at least 85 % alike: set size, smallest linked id, and which one stays."""
    return near_duplicates(_documents(spark, path), percent=85)


def _token_digests(found: DataFrame) -> DataFrame:
    """Digests of the token ids and of the text decoded from them, given (doc_id, tokens)."""
    written = F.array_join(F.col("tokens.ids").cast("array<string>"), " ")
    return found.select(
        "doc_id", F.size("tokens.ids").cast("long").alias("n_tokens"),
        F.sha2(written.cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("tokens.decoded").cast("binary"), 256).alias("decoded_sha256"),
    )


def document_tokens(spark: SparkSession, path: str) -> DataFrame:
    """Encode every text with the 50k byte-level vocabulary and decode the ids again."""
    tokens = byte_bpe.encode_and_decode(spark, F.col("text"), byte_bpe.read_ranks())
    return _token_digests(_documents(spark, path).select("doc_id", tokens.alias("tokens")))


def document_pieces(spark: SparkSession, path: str) -> DataFrame:
    """Encode every text with the 32k sentencepiece vocabulary, with an end id, and decode the ids again."""
    tokens = piece_bpe.encode_and_decode(spark, F.col("text"), piece_bpe.read_model())
    return _token_digests(_documents(spark, path).select("doc_id", tokens.alias("tokens")))


def document_probabilities(spark: SparkSession, path: str) -> DataFrame:
    """log10 probability of every text under context trees learnt from nine tenths of the documents."""
    held_out = _held_out(10, 0)
    scores = language_model_scores(_documents(spark, path), ~held_out)
    return scores.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def document_fingerprints(spark: SparkSession, path: str) -> DataFrame:
    """Fingerprints of every text and of an edit of it, whose last quarter comes from the next document."""
    docs = _documents(spark, path).select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    pairs = with_next(docs, "doc_id", {"next_text": "text"})
    moved = F.floor(F.length("text") / 4).cast("int")
    edited = F.concat(
        F.substring(F.col("text"), F.lit(1), F.length("text") - moved), F.substring(F.col("next_text"), F.lit(1), moved)
    )
    marked = pairs.select(
        "doc_id", F.length("text").cast("long").alias("n_chars"), F.sha2(edited.cast("binary"), 256).alias("edited_sha256"),
        fingerprint(F.col("text")).alias("fingerprint"), fingerprint(edited).alias("edited_fingerprint"),
    )
    marked = with_next(saved(marked, "fingerprints"), "doc_id", {"next_fingerprint": "fingerprint"})
    return marked.select(
        "doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint",
        likeness(F.col("fingerprint"), F.col("edited_fingerprint")).alias("near_edited"),
        likeness(F.col("fingerprint"), F.col("next_fingerprint")).alias("near_next"),
    )


def document_toxicity(spark: SparkSession, path: str) -> DataFrame:
    """Toxicity score of every text, learnt from two thirds of the labelled documents."""
    docs, held_out = _documents(spark, path), _held_out(3, 1)
    weights = toxicity.train(docs, spark.read.parquet(f"{path.rstrip('/')}/labels.parquet").where(~held_out))
    scored = docs.select("doc_id", held_out.alias("held_out"), toxicity.toxicity(docs, weights).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.7).cast("int"))


def document_languages(spark: SparkSession, path: str) -> DataFrame:
    """Language of every text, learnt from four fifths of the documents that name one.

    The closest language stands even where the margin is narrow; `accepted` tells which are safe.
    """
    docs, held_out = _documents(spark, path), _held_out(5, 0)
    found = language.classify(docs, language.train(docs.where(~held_out)))
    scored = docs.select("doc_id", held_out.alias("held_out"), found.alias("found"))
    return scored.select("doc_id", "held_out", F.col("found.best").alias("lang_pred"), "found.score", "found.accepted")


def document_secrets(spark: SparkSession, path: str) -> DataFrame:
    """Secrets in every text: counts of the known formats, a digest of their spans, and all spans."""
    docs = _documents(spark, path)
    found = find_secrets(docs.select("doc_id", "text"), train_characters(labelled_strings(docs)))
    count = lambda kind: F.size(F.filter("base_spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    written = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    return found.select(
        "doc_id", *map(count, ("assign", "access", "hex")),
        F.sha2(written("base_spans").cast("binary"), 256).alias("base_sha256"), written("spans").alias("spans"),
    )


def document_line_quality(spark: SparkSession, path: str) -> DataFrame:
    """Quality score of every text, learnt from three quarters of the labelled documents."""
    docs, held_out = _documents(spark, path), _held_out(4, 2)
    model = line_quality.train(docs, spark.read.parquet(f"{path.rstrip('/')}/labels.parquet").where(~held_out))
    scored = docs.select("doc_id", held_out.alias("held_out"), line_quality.line_quality(docs, model)["score"].alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.7).cast("int"))


def document_mix(spark: SparkSession, path: str) -> DataFrame:
    """How many words of every document the training mix takes, and where they first stand in it.

    Rows are in training order, documents that are never taken last.
    """
    plan = mixing_plan(_documents(spark, path))
    words = F.aggregate("copies", F.lit(0).cast("long"), lambda total, c: total + c["words"])
    first = F.get("copies", F.lit(0))
    return plan.select(
        F.col("id").alias("doc_id"), "size", "source_size", "target", words.alias("taken"),
        first["position"].alias("position"), first["start"].alias("start"),
    ).orderBy(F.asc_nulls_last("start"), "doc_id")


def document_host_rules(spark: SparkSession, path: str) -> DataFrame:
    """Quality rules on every text, with the record of its source as a host."""
    return apply_rules(_documents(spark, path))
