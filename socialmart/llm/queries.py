"""Corpus jobs over a folder of tables: each function takes a session and the folder and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from socialmart.llm.language import LanguageModel, identify_languages, learn_languages
from socialmart.llm.leaks import find_leaks
from socialmart.llm.licence_texts import LICENCES
from socialmart.llm.licences import find_licences
from socialmart.llm.lines import drop_repeated_lines
from socialmart.llm.near import NearRule, near_duplicates
from socialmart.llm.packing import Capacity, pack
from socialmart.llm.passages import RepeatRule, remove_repeats
from socialmart.llm.periods import collapse_runs
from socialmart.llm.quality import judge_quality
from socialmart.llm.sharding import shard_documents
from socialmart.llm.store import read_table
from socialmart.llm.toxicity import learn_toxicity, score_toxicity
from socialmart.llm.whitening import whiten


def held_out(key: str = "doc_id") -> Column:
    """A fixed quarter of the ids, on which no model is fitted."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % 4 == 2


def language_model(documents: DataFrame) -> LanguageModel:
    """Languages learned from the documents that are not held out."""
    return learn_languages(documents.where(~held_out()))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, learned from the documents that are not held out."""
    documents = read_table(spark, root, "documents")
    return identify_languages(documents, language_model(documents)).select("doc_id", held_out().alias("held_out"), "lang_pred", "score")


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that share 85 % of their three-word shingles, directly or through others."""
    return near_duplicates(read_table(spark, root, "documents"), NearRule(shingle=3, percent=85))


def documents_without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document without the 20-word passages that occur earlier, as a digest of the words."""
    kept = remove_repeats(read_table(spark, root, "documents"), RepeatRule(window=20))
    words = F.trim(F.regexp_replace("text", r"[\x20\x09-\x0D]+", " "))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2(F.encode(words, "utf-8"), 256).alias("kept_sha256"))


def tokenizer_file() -> str:
    """The byte-level BPE vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document's tokens packed into as few sequences of 2,048 as possible."""
    return pack(read_table(spark, root, "documents"), tokenizer_file(), Capacity(tokens=2048))


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Documents that hold benchmark items, word for word or with other numbers, names and units."""
    return find_leaks(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))


def sharded_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document's shard out of 16 by its id alone, with its slot there."""
    placed = shard_documents(read_table(spark, root, "documents"), 16)
    return placed.select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Which documents have statistics unlike those of their language and source."""
    return judge_quality(read_table(spark, root, "documents"))


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """The probability that each document is toxic, learned from the labelled documents that are not held out."""
    documents = read_table(spark, root, "documents")
    model = learn_toxicity(documents.where(~held_out()), read_table(spark, root, "labels"))
    scored = score_toxicity(documents, model)
    return scored.select("doc_id", held_out().alias("held_out"), "score", F.expr("int(score >= 0.3)").alias("predicted"), "passages")


def document_licences(spark: SparkSession, root: str) -> DataFrame:
    """Licence texts and notices inside documents."""
    return find_licences(read_table(spark, root, "documents"), LICENCES)


def whitened_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Embeddings in steps of 1/64, whitened on the distinct ones: a row for each vector and component.

    Vectors that are null or hold an entry that is null or not finite are left out.
    """
    table = read_table(spark, root, "embeddings")
    finite = F.forall("embedding", lambda c: c.isNotNull() & (F.abs(c) < float("inf")))
    steps = F.transform("embedding", lambda c: F.floor(c.cast("double") * 64) + 1_000_000)
    out = whiten(table.select("vec_id", F.when(finite, steps).alias("x")), "vec_id", "x")
    parts = F.posexplode(F.arrays_zip("whitened", "explained")).alias("at", "part")
    return out.select("vec_id", "n", "deviation", "identity_error", parts).select(
        "vec_id", (F.col("at") + 1).alias("component"), "n", F.col("deviation").cast("long").alias("deviation"), "part.whitened", "part.explained", "identity_error"
    )


def documents_without_shared_lines(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document without the lines that three or more hold, as a digest of the text."""
    kept = drop_repeated_lines(read_table(spark, root, "documents"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2(F.encode("text", "utf-8"), 256).alias("kept_sha256"))


def period_report(documents: DataFrame) -> DataFrame:
    """The runs of words that repeat with a period in each document, the one of most periods, and digests of all runs and of the text without them.

    Of runs with equally many periods, the first counts, then the one with the smaller period.
    """
    found = collapse_runs(documents)
    more = lambda best, run: best.isNull() | (run["length"] * best["period"] > best["length"] * run["period"])
    none = F.lit(None).cast(found.schema["runs"].dataType.elementType)
    best = F.aggregate("runs", none, lambda best, run: F.when(more(best, run), run).otherwise(best))
    listed = F.array_join(F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n"))), "")
    return found.withColumn("best", best).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "best.start", "best.length", "best.period",
        F.expr("1000 * best.length div best.period").alias("exponent_milli"),
        F.sha2(F.encode(listed, "utf-8"), 256).alias("runs_sha256"), F.sha2(F.encode("text", "utf-8"), 256).alias("collapsed_sha256"),
    )
