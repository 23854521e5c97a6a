"""Prepare a document collection for training, in five stages.

Each stage takes ``(spark, docs, sf_dir)`` and returns a DataFrame, which is
written as Parquet and read again for the next: reject documents of low quality,
keep one of each group of near-duplicates, redact secrets, mix the sources to
their target weights, and pack what is left into training sequences.  All but
the last return the columns of ``documents``, whatever these are called, and an
empty table stays empty through all of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from driftwood.llm import mixing, packing, quality, secrets, simhash
from driftwood.llm.queries import tokenizer_file
from driftwood.session import materialize


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality rules keep; those with a null or empty text go, equal texts share their fate."""
    name = quality.unused_name(docs, "quality")
    return quality.score_quality(docs, name=name).where(F.col(name)["kept"]).select(*[F.col(f"`{c}`") for c in docs.columns])


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near-duplicates; null and empty texts are a group."""
    return simhash.keep_one_per_group(docs, shingle=3, distance=3)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, repeated ones too, with secrets replaced by their kinds; null texts stay null."""
    return secrets.redact_secrets(docs).withColumn("n_chars", F.length("text").cast("long"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them; those without words stay, and a null source is one."""
    return mixing.take_copies(docs, mixing.mix(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The tokens of all documents, and their places in sequences of 4096; a null or empty text has its end token alone."""
    return packing.pack(docs, tokenizer_file(), max_tokens=4096, end_id=1)


STAGES = [
    ("quality rules", keep_good),
    ("SimHash near-dedup", drop_near_copies),
    ("secret scans", redact_secrets),
    ("mixing sources", mix_sources),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in a folder of Parquet tables."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), f"corpus-{name.replace(' ', '-')}")
    return docs
