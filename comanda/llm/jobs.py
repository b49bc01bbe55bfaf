"""The corpus operators applied to a folder of tables.

Each job is ``name(spark, tables_dir)`` and works on whole tables.  Tokenizer
files are looked for in the folder that TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from comanda.llm import (
    language_id, licence_index, mixing, near_duplicates, packing, quality_model, quality_rules,
    repeated_passages, secret_ledger, token_files, vector_search,
)
from comanda.sources.workspace import new_area

VOCABULARY = "word_bpe_49k.json"
END_ID = 2


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def tokenizer_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents as one-document sequences of power-of-two length."""
    sequences = packing.pack(_table(spark, tables_dir, "documents"), tokenizer_file(), END_ID)
    return sequences.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"),
                            "doc_tokens", "sequence_id", "offset")


def token_id_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents as token-id files and describe what they hold."""
    path = new_area(spark, "token-files")
    token_files.write_token_files(_table(spark, tables_dir, "documents"), path,
                                  tokenizer_file(), END_ID)
    return token_files.read_token_files(spark, path).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def secret_findings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scan all documents for secrets and describe those of each document."""
    documents, path = _table(spark, tables_dir, "documents"), new_area(spark, "secret-ledger")
    new = secret_ledger.scan_new_texts(documents, secret_ledger.read_ledger(spark, path))
    new.write.mode("append").parquet(path)
    found = secret_ledger.secrets_by_document(documents, secret_ledger.read_ledger(spark, path))

    def count(kind: str) -> Column:
        spans = F.filter("spans", lambda s: s.kind == kind)
        return F.size(spans).cast("long").alias(f"n_{kind}")

    spans = secret_ledger.span_list(F.col("spans"))
    return found.select("doc_id", count("assign"), count("access"), count("hex"),
                        F.sha2(spans, 256).alias("base_sha256"), spans.alias("spans"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measure all documents and tell which pass the quality rules."""
    judged = quality_rules.judge(_table(spark, tables_dir, "documents"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines",
                         "n_repeat_words", "base_failed", "kept", "class_distance",
                         "word_distance")


def _held_out() -> Column:
    """A fixed fifth of the documents, kept out of training to measure accuracy on."""
    fold = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5
    return F.coalesce(fold == 0, F.lit(False))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of all documents, learnt from four fifths of them."""
    documents = _table(spark, tables_dir, "documents")
    model = language_id.fit(documents.where(~_held_out()))
    return language_id.identify(documents, model).select(
        "doc_id", _held_out().alias("held_out"), "lang_pred", "score", "rejected")


def document_perplexity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How well a model of the trusted documents predicts each document."""
    documents = _table(spark, tables_dir, "documents")
    trusted = quality_model.trusted_documents(_table(spark, tables_dir, "labels"))
    judged = quality_model.judge(documents, trusted, new_area(spark, "quality-model"), ["doc_id", "lang"])
    return judged.select("document.*", "perplexity", "perplexity_limit",
                         (F.col("perplexity") <= F.col("perplexity_limit")).alias("kept"))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 5 nearest of all embeddings for every 50th one."""
    path = new_area(spark, "vector-index")
    vector_search.write_index(_table(spark, tables_dir, "embeddings"), path, "vec_id", "embedding")
    return vector_search.search(spark, path, F.col("id") % 50 == 0, 5)


def mixed_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The place of all documents in a corpus mixed by the square root of each
    source's size, in blocks of 100,000 characters."""
    documents = _table(spark, tables_dir, "documents").select(
        "doc_id", "source", F.char_length("text").alias("chars"))
    mixed = mixing.mix(documents, F.col("chars"), 100_000)
    return mixed.select("document.*", "stream", "block", "slot", "place")


def duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents whose three-word shingles are 85 percent the same."""
    return near_duplicates.near_duplicates(_table(spark, tables_dir, "documents"),
                                           new_area(spark, "near-duplicates"), 3, 85)


def shared_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Passages of 50 words or more that documents share."""
    return repeated_passages.repeated_passages(_table(spark, tables_dir, "documents"),
                                               new_area(spark, "repeated-passages"))


def licence_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where all documents name licences, in fixed phrases or known notices."""
    found = licence_index.scan(_table(spark, tables_dir, "documents"))

    def labels(*columns: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(F.concat(*columns))), ",")

    phrases, notices = F.col("phrases"), F.col("notices")
    scores = F.concat(F.transform(phrases, lambda p: F.lit(1.0)), notices["score"])
    return found.select(
        "doc_id", "n_words", F.size(phrases).cast("long").alias("n_base"),
        F.array_min(phrases["start"]).alias("first_word"),
        F.array_max(phrases["start"]).alias("last_word"),
        labels(phrases["label"]).alias("base_labels"),
        labels(phrases["label"], notices["label"]).alias("labels"),
        F.coalesce(F.array_max(scores), F.lit(0.0)).alias("score"))
