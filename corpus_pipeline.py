"""From raw documents to training sequences, in five stages.

    from pyspark.sql import SparkSession
    import corpus_pipeline

    sequences = corpus_pipeline.run(SparkSession.builder.getOrCreate(), "/data/corpus")

The folder holds documents.parquet and labels.parquet.  Each stage reads what
the one before wrote, under the session's spark.checkpoint.dir.  A document
whose text is null is treated as an empty one and stays in until it is packed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from comanda.llm import jobs, mixing, near_duplicates, packing, quality_model, secret_ledger
from comanda.sources.workspace import new_area

# A column that the documents have from the first stage to the second.
ROW_ID = "pipeline_row_id"


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents that a model of the trusted ones finds surprising.

    The others get a ROW_ID, as several may share a doc_id or have none.  It
    is final once the result is written.
    """
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    trusted = quality_model.trusted_documents(labels)
    judged = quality_model.judge(docs, trusted, new_area(spark, "quality-model"))
    return quality_model.accepted(judged).withColumn(ROW_ID, F.monotonically_increasing_id())


def distinct_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave one document of each group of near-duplicates, told apart by ROW_ID."""
    rows = docs.select(F.col(ROW_ID).alias("doc_id"), "text")
    groups = near_duplicates.near_duplicates(rows, new_area(spark, "near-duplicates"))
    kept = groups.where("kept").select(F.col("doc_id").alias(ROW_ID))
    return docs.join(kept, ROW_ID, "left_semi").drop(ROW_ID)


def without_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Put a mark in the place of passwords, keys and tokens."""
    path = new_area(spark, "secret-ledger")
    secret_ledger.scan_new_texts(docs, secret_ledger.read_ledger(spark, path)).write.parquet(path)
    clean = secret_ledger.redacted(docs, secret_ledger.read_ledger(spark, path))
    if "n_chars" not in clean.columns:
        return clean
    return clean.withColumn("n_chars", F.coalesce(F.char_length("text").cast("long"), "n_chars"))


def mixed_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Put the documents into an order in which every stretch has the target mix.

    Each file written from the result is such a stretch, so files can be read
    in any order.
    """
    return mixing.in_mixed_order(mixing.mix(docs, F.char_length("text"), 100_000))


def packed_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut the documents into training sequences of token ids."""
    return packing.pack(docs, jobs.tokenizer_file(), jobs.END_ID)


STAGES = [
    ("quality classifier", good_documents),
    ("near duplicates", distinct_documents),
    ("secrets", without_secrets),
    ("mixing", mixed_documents),
    ("packing", packed_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    area = new_area(spark, "corpus-pipeline")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{area}/{number}")
        docs = spark.read.parquet(f"{area}/{number}")
    return docs
