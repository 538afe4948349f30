"""The corpus pipeline: from raw documents to packed training sequences, in five written stages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from socialmart.llm.bits import rows_of
from socialmart.llm.language import UNDETERMINED, identify_languages
from socialmart.llm.leaks import find_leaks
from socialmart.llm.near import near_duplicates
from socialmart.llm.numbering import numbered
from socialmart.llm.packing import Capacity, pack
from socialmart.llm.passages import remove_repeats
from socialmart.llm.queries import language_model, tokenizer_file
from socialmart.llm.store import bound_batches, read_table, written

#: Shorter benchmark items stand in many texts by chance.
LEAST_ITEM_WORDS = 4
#: A sequence mixes no more documents than this.
SEQUENCE = Capacity(tokens=2048, documents=32)


def with_own_ids(docs: DataFrame) -> DataFrame:
    """Make ``doc_id`` unique and keep the one that came with the row as ``given_id``.

    Rows whose id is null or stands in several rows get unused ids; so each is a document of its own. They
    come after the others where the order of ids counts, or before them if those reach the largest long.
    """
    docs = docs.withColumn("doc_id", F.col("doc_id").cast("long")).withColumn("given_id", F.col("doc_id"))
    shared = written(docs.groupBy("doc_id").count().where("count > 1 or doc_id is null").select("doc_id"), "shared-ids")
    if shared.isEmpty():
        return docs
    rows = docs.where("doc_id is null").unionByName(rows_of(docs, "doc_id", shared).select(docs.columns))
    rows = written(rows.withColumn("_all", F.lit(0)), "rows-of-shared-ids")
    others = docs.where("doc_id is not null").join(shared, "doc_id", "left_anti").select(docs.columns)
    low, high = others.agg(F.coalesce(F.min("doc_id"), F.lit(0)), F.coalesce(F.max("doc_id"), F.lit(0))).first()
    count = rows.count()
    free = high + 1 if high + count < 1 << 63 else low - count
    rows = written(numbered(rows, "_all", ["given_id", "text"]).withColumn("doc_id", F.col("number") + F.lit(free)).select(docs.columns), "own-ids")
    return others.unionByName(rows)


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents whose language is recognised; texts without a letter go, null and empty ones too.

    Documents without a language get the recognised one. Every row gets an id of its own.
    """
    bound_batches(spark)
    docs = with_own_ids(docs)
    found = identify_languages(docs, language_model(docs))
    known = found.where(F.col("lang_pred") != UNDETERMINED).select("doc_id", "lang_pred")
    return docs.join(known, "doc_id").withColumn("lang", F.coalesce("lang", "lang_pred")).select(docs.columns)


def one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates, the one with the least id."""
    return docs.join(near_duplicates(docs).where("kept").select("doc_id").distinct(), "doc_id", "left_semi").select(docs.columns)


def fresh_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that occur earlier in the corpus; documents with nothing left go."""
    cut = remove_repeats(docs).where("n_removed < n_words").select("doc_id", F.col("text").alias("_text"))
    out = docs.drop("text").join(cut, "doc_id").withColumn("text", F.col("_text"))
    if "n_chars" in docs.columns:
        out = out.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return out.select(docs.columns)


def without_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold benchmark items of four words or more."""
    words = F.filter(F.split("text", r"[\x20\x09-\x0D]+"), lambda w: w != "")
    leaks = find_leaks(docs, read_table(spark, sf_dir, "benchmark").where(F.size(words) >= LEAST_ITEM_WORDS))
    return docs.join(leaks.select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


def sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize what is left and pack it into training sequences, under the ids that the documents came with.

    Each piece has its token ids and its place in a sequence, so sorted pieces are the training data.
    """
    packed = pack(docs, tokenizer_file(), SEQUENCE, with_ids=True)
    given = docs.where("not (doc_id <=> given_id)").select("doc_id", "given_id", F.lit(True).alias("_other"))
    return packed.join(given, "doc_id", "left").withColumn("doc_id", F.when(F.col("_other"), F.col("given_id")).otherwise(F.col("doc_id"))).select(packed.columns)


STAGES = [
    ("language", known_language),
    ("near-duplicates", one_of_each),
    ("repeated passages", fresh_passages),
    ("benchmark leaks", without_benchmarks),
    ("packing", sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table; each stage's result is written and read again."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
