"""Corpus pipeline: from raw documents to packed training sequences.

Five stages, in order: documents scored as toxic go; of each group of similar
documents one stays; passages repeated from other documents go; personal data
is replaced; what is left is packed into sequences.  Every stage takes
``(spark, docs, sf_dir)`` and works on all that the one before it kept.

Ids may repeat or be null, so stages decide by ``row_id``, which is a row's own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from procura.llm import jaccard, packing, passages, privacy, toxicity
from procura.llm.text import saved


def _numbered(docs: DataFrame) -> DataFrame:
    """Adds ``row_id``, ascending by doc_id, null ids last; it holds for the rows as they are written next."""
    order = [F.col("doc_id").asc_nulls_last(), F.col("row_id")]  # the second one keeps rows with one id from filling a task
    return (docs.withColumn("row_id", F.monotonically_increasing_id()).repartitionByRange(*order).sortWithinPartitions(*order)
            .withColumn("row_id", F.monotonically_increasing_id()))


def _rows(docs: DataFrame) -> DataFrame:
    """``docs`` with a ``row_id``: the one they have, or a new one, written once."""
    return docs if "row_id" in docs.columns else saved(_numbered(docs))


def _like_documents(docs: DataFrame, text: str = "text") -> DataFrame:
    """The columns of ``documents``, with ``n_chars`` counted anew, and ``row_id``."""
    return docs.select("row_id", "doc_id", F.col(text).alias("text"), "lang", "source",
                       F.length(F.coalesce(F.col(text), F.lit(""))).cast("long").alias("n_chars"))


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps documents with a toxicity score under 0.7, learnt from all of ``labels``."""
    kept = toxicity.without_toxic(docs, toxicity.fit(docs, spark.read.parquet(f"{sf_dir}/labels.parquet")))
    return _like_documents(kept if "row_id" in docs.columns else _numbered(kept))


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of every group of similar ones, copies included: one with the smallest id."""
    docs = _rows(docs)
    similar = jaccard.similar_documents(docs.select(F.col("row_id").alias("doc_id"), "text"))
    gone = similar.where("component_id < doc_id").select(F.col("doc_id").alias("row_id"))
    return _like_documents(docs.join(gone, "row_id", "left_anti"))


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Takes passages of 50 words or more out of all documents but the first; documents of nothing else go.

    A text that loses nothing stays as it is, white space included.
    """
    return _like_documents(passages.documents_without_repeats(_rows(docs), key="row_id", unique=True))


def replace_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Puts the kind of data in place of e-mail addresses, IP addresses, card, phone and account numbers and secrets."""
    return _like_documents(privacy.without_personal_data(_rows(docs)))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Packs the texts' tokens into sequences of 2048: the pieces with their tokens, ready for training."""
    return packing.packed_documents(_rows(docs), whole=True)


STAGES = [
    ("toxicity", drop_toxic),
    ("similar documents", keep_one_of_similar),
    ("repeated passages", drop_repeated_passages),
    ("personal data", replace_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the folder's ``documents``; each one's result is written before the next reads it."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES[:-1]:
        docs = saved(stage(spark, docs, sf_dir))
    return STAGES[-1][1](spark, docs, sf_dir)
