"""Each operator applied to a whole table: functions of a session and a folder of Parquet tables."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from driftwood.llm import chat, language, lexical_search, mixing, packing, quality, repeats, secrets, simhash, templates
from driftwood.llm import vector_codes, web_archive, winnowing
from driftwood.session import fresh_dir

TOKENIZER = "word_bpe_49k.json"


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_file() -> str:
    """The tokenizer that packing uses, in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without the 200-byte strings that occur more than once."""
    found = repeats.remove_repeats(_table(spark, folder, "documents"), length=200)
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def _joined(spans: Column) -> Column:
    """``kind:start:end`` items, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document holds secrets, with counts by kind."""
    found = secrets.find_secrets(_table(spark, folder, "documents"))
    base = ("assign", "access", "hex")
    of = lambda kinds: F.filter("secrets", lambda s: s["kind"].isin(*kinds))
    counts = [F.size(of([kind])).cast("long").alias(f"n_{kind}") for kind in base]
    listed = _joined(of(base))
    return found.select("doc_id", *counts, F.sha2(listed, 256).alias("base_sha256"), _joined(F.col("secrets")).alias("spans"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Every page written to web archives and read back: payload size, digest and record type."""
    packages = web_archive.write_packages(_table(spark, folder, "pages"), fresh_dir(spark, "web-archive"))
    records = web_archive.read_packages(packages)
    ids = [F.col(c).cast("long").alias(n) for c, n in (("record_id", "page_id"), ("refers_to", "refers_to"))]
    return records.select(ids[0], "payload_bytes", "payload_digest", "record_type", ids[1])


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """The place of every document in training sequences of 4096 tokens."""
    return packing.pack(_table(spark, folder, "documents"), tokenizer_file(), max_tokens=4096, end_id=1).drop("ids")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Documents with their SimHash fingerprint, and the group of those linked at three bits or fewer."""
    found = simhash.near_duplicates(_table(spark, folder, "documents"), shingle=3, distance=3)
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from three quarters of the labelled ones."""
    docs = _table(spark, folder, "documents").withColumn("held_out", F.crc32(F.col("doc_id").cast("string")) % 4 == 2)
    model = language.fit_languages(docs.where("not held_out"))
    found = docs.withColumn("found", language.identify(model, F.col("text")))
    return found.select("doc_id", "held_out", F.col("found.language").alias("lang_pred"), "found.score")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    return templates.extract_text(_table(spark, folder, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Measures of every document's text, and whether it is good enough to keep."""
    scored = quality.score_quality(_table(spark, folder, "documents"))
    measures = [f"quality.{m}" for m in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")]
    return scored.select("doc_id", *measures, "quality.base_failed", "quality.kept", "quality.probability", "quality.votes")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix of the sources takes."""
    return mixing.mix(_table(spark, folder, "documents")).select("doc_id", "size", "source_size", "target", "taken", "source", "rate", "copies")


def compared_texts(pairs: DataFrame) -> DataFrame:
    """Fingerprints of every document and of an edited copy of it, and how alike they are.

    ``pairs`` has ``doc_id, text, edited, next_text``; the text is compared with the
    edited copy and with another document's text.
    """
    measured = pairs.select(
        "doc_id", F.length("text").cast("long").alias("n_chars"), F.sha2("edited", 256).alias("edited_sha256"), "text", "edited", "next_text"
    )
    found = winnowing.compare(measured, "text", "edited", "next_text")
    alike = F.col("likeness")
    edited = F.col("other_fingerprint").alias("edited_fingerprint")
    return found.select("doc_id", "n_chars", "edited_sha256", "fingerprint", edited, alike[0].alias("near_edited"), alike[1].alias("near_next"))


def formatted_conversations(turns: DataFrame) -> DataFrame:
    """Conversations as training texts: what can be read back from each, and what a model is trained on."""
    found = chat.format_conversations(turns).withColumn("said", chat.read_back(F.col("text")))
    found = found.withColumn("trained", chat.trained_text(F.col("text"), F.col("turns")))
    listed = F.array_join(F.transform("said", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return found.select(
        "conv_id",
        F.size("said").cast("long").alias("n_turns"),
        F.sha2(listed, 256).alias("turns_sha256"),
        F.length("trained").cast("long").alias("loss_chars"),
        F.sha2("trained", 256).alias("loss_sha256"),
        F.length("text").cast("long").alias("formatted_chars"),
        "rewritten",
    )


def compressed_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """A code of 16 bytes for every embedding, from codebooks trained on all of them."""
    codes, codebooks = vector_codes.compress(_table(spark, folder, "embeddings"), parts=16, entries=64, rounds=2)
    digest = F.lit(vector_codes.digest(codebooks)).alias("codebooks_sha256")
    return codes.select("vec_id", F.lower(F.hex("codes")).alias("code"), "error", "label_error", digest)


def ranked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The 50 documents that match each benchmark item best."""
    return lexical_search.search(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"), top=50)
