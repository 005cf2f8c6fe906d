"""One function per job over a data folder's documents, embeddings and pages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterflow.session import run_dir

from . import centroids, mixing, pieces, repeats, token_files, toxicity, urls
from .embedding_duplicates import near_duplicate_vectors
from .licences import scan_licences
from .near_duplicates import near_duplicates
from .nearest import nearest_neighbours
from .token_counts import count_tokens


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def mix_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a weighted mix of all sources takes."""
    return mixing.mix_documents(_table(spark, folder, "documents"))


def encode_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Piece count of every document, with digests of its piece ids and of the text they decode to."""
    encoded = pieces.encode_documents(_table(spark, folder, "documents"), pieces.read_model())
    return encoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("ids", ","), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded"), 256).alias("decoded_sha256"),
    )


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of every document, and whether it is longer than a 4,096-token context."""
    return count_tokens(_table(spark, folder, "documents"), pieces.read_model())


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share four fifths of their word pairs, and the one of each group to keep."""
    found = near_duplicates(_table(spark, folder, "documents"), words=2)
    return found.withColumn("kept", F.col("doc_id") == F.col("component_id"))


def near_duplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of embeddings with a cosine of 0.95 or more, and the one of each group to keep."""
    found = near_duplicate_vectors(_table(spark, folder, "embeddings"))
    return found.withColumn("kept", F.col("vec_id") == F.col("component_id"))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest neighbours of every hundredth embedding."""
    return nearest_neighbours(_table(spark, folder, "embeddings"), F.col("vec_id") % 100 == 0)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document, from labels of three quarters of the documents."""
    documents = _table(spark, folder, "documents").select("doc_id", "lang", "text")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = toxicity.train(documents, _table(spark, folder, "labels").where(~held_out))
    scored = toxicity.score_toxicity(documents, model)
    return scored.select(
        "doc_id",
        held_out.alias("held_out"),
        F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.3).cast("int").alias("predicted"),
        "rejected",
    )


#: Hosts and paths that the URL filter allows or blocks outright.
URL_RULES = [
    ("com", "/", True),
    ("example.com", "/en/", False),
    ("www.example.com", "/en/", True),
    ("net", "/es/", False),
    ("net", "/fr/", False),
]


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether to allow or block every page, by the URL rules or else by what URLs like it were judged."""
    return urls.filter_urls(_table(spark, folder, "pages"), URL_RULES)


def document_licences(spark: SparkSession, folder: str) -> DataFrame:
    """Licences that documents state, with the licence sentences found in them."""
    return scan_licences(_table(spark, folder, "documents"))


def repeated_text(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document is left without the 200-byte strings that occur more than once."""
    left = repeats.remove_repeats(_table(spark, folder, "documents"))
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def embedding_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Embeddings in eight clusters, with how far they lie from their centres in all."""
    found = centroids.cluster_points(centroids.integer_points(_table(spark, folder, "embeddings")))
    sums = found.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia"))
    sums = sums.withColumn("inertia", F.sum("cluster_inertia").over(Window.partitionBy()))
    return found.join(F.broadcast(sums), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia",
        F.sha2(F.array_join("centroid", ","), 256).alias("centroid_sha256"),
    )


def token_files_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Write the token ids of all documents to binary files and read every document back by its key."""
    documents, tokenizer, path = _table(spark, folder, "documents"), token_files.read_tokenizer(), run_dir(spark, "token-files")
    index = token_files.write_token_files(documents, tokenizer, path)
    back = token_files.read_documents(token_files.find_documents(documents, index), path, tokenizer)
    return back.select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
