"""A training corpus from raw documents: drop toxic and duplicate text, mix the sources, encode.

Each stage takes (session, documents, data folder) and returns what it keeps of
the documents, with their columns; the last one returns the encoded corpus.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterflow.llm import mixing, pieces, repeats, toxicity
from meterflow.llm.near_duplicates import near_duplicates
from meterflow.llm.row_ids import numbered, unused
from meterflow.llm.stored import stored


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the toxicity classifier, trained on the folder's labels, doesn't reject."""
    model = toxicity.train(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    # Columns that the scores would replace step aside.
    aside = {c: unused(docs, f"{c}_aside") for c in docs.columns if c.lower() in ("toxicity", "rejected")}
    kept = toxicity.score_toxicity(docs.withColumnsRenamed(aside), model).where("not rejected").drop("toxicity", "rejected")
    return kept.withColumnsRenamed({new: c for c, new in aside.items()}).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group that shares four fifths of its five-word shingles.

    An id that several rows carry stays on one row; rows without an id are documents of their own.
    """
    rows, own = numbered(docs)
    unnamed = F.col("given").isNull()
    kept = (
        near_duplicates(rows).join(rows.select("doc_id", F.col(own).alias("given")), "doc_id")
        .groupBy("component_id")
        .agg(F.min(F.struct(unnamed.alias("unnamed"), "given", "doc_id")).alias("one"))
        .select("one.*")
        .groupBy("given", F.when(unnamed, F.col("doc_id")).alias("row"))
        .agg(F.min("doc_id").alias("doc_id"))
    )
    return rows.join(kept.select("doc_id"), "doc_id", "left_semi").withColumn("doc_id", F.col(own)).select(*docs.columns)


def drop_repeated_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, without the 200-byte strings that occur more than once; ``n_chars``, if there, follows."""
    rows, own = numbered(docs)
    left = repeats.without_repeats(rows).withColumn("doc_id", F.col(own)).select(*docs.columns)
    return left.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else left


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents as often as a weighted mix of their sources takes them."""
    return mixing.repeat_documents(docs)


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Piece ids of every document, and where in its text each piece ends."""
    return pieces.encode_documents(docs, pieces.read_model()).drop("decoded")


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("repeated text", drop_repeated_text),
    ("source mix", mix_sources),
    ("encoding", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """The encoded corpus of a data folder's documents; every stage is stored before the next reads it."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, folder))
    return docs
