"""From raw documents to packed training sequences.

Each stage takes the documents that its predecessor kept. ``run`` applies
them in order, writing every result to the session's shared checkpoint
folder and reading it from there, so a lost executor costs no more than the
stage at work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.credentials import redacted
from strata.llm.curriculum import mixed_documents
from strata.llm.near_duplicates import without_near_duplicates
from strata.llm.packing import packed, tokenizer_definition
from strata.llm.storage import stored
from strata.llm.toxicity import labelled_examples, learn, scored
from strata.session import read_table


def recounted(docs: DataFrame) -> DataFrame:
    """``docs`` with ``n_chars``, if there is one, set to the length of the text."""
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn("n_chars", F.coalesce(F.length("text"), "n_chars").cast(docs.schema["n_chars"].dataType))


def reject_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents that score under 0.5, by a model learned from the folder's labels."""
    model = learn(labelled_examples(docs, read_table(spark, folder, "labels")))
    return scored(docs, model, "__toxicity").where("__toxicity < 0.5").select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group that shares 80 % of its five-word shingles."""
    return without_near_duplicates(docs)


def redact_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with secrets replaced by their kind."""
    return recounted(redacted(docs))


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents that the mix takes, in training order and repeated as it asks."""
    return recounted(mixed_documents(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Every document's pieces with their sequence and offset."""
    return packed(docs, tokenizer_definition())


STAGES = [
    ("toxicity", reject_toxic),
    ("near duplicates", drop_near_duplicates),
    ("secrets", redact_secrets),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """The packed sequences of the folder's documents."""
    docs = read_table(spark, folder, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, folder))
    return docs
