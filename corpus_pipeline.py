"""The corpus pipeline: from raw documents to token ids.

Toxic documents go first, then near copies, then passages that still repeat.
What is left is mixed to the target weights of its sources and encoded. Every
stage takes the rows that the one before it kept, stored as Parquet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadstar.llm import byte_pairs, near_copies, repeats, source_mix, toxicity
from roadstar.llm.queries import table, tokenizer_file
from roadstar.llm.tables import stored


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose toxicity stays below the threshold."""
    model = toxicity.train_toxicity(docs, table(spark, sf_dir, "labels"))
    return toxicity.score_toxicity(docs, model).where(F.col("toxicity") < toxicity.THRESHOLD).select(docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each class of near copies; documents without an id all stay.

    Different texts under one id are different documents.
    """
    # Numbers of their own tell repeated ids apart, and whole rows as one column cannot clash with them.
    rows = stored(docs.where("doc_id is not null").select(F.struct(*docs.columns).alias("row"), F.monotonically_increasing_id().alias("number")), "numbered")
    classes = near_copies.near_copy_classes(rows.select(F.col("number").alias("doc_id"), F.col("row.text").alias("text")))
    kept = classes.where("kept").select(F.col("doc_id").alias("number"))
    return rows.join(kept, "number", "left_semi").select("row.*").unionByName(docs.where("doc_id is null"))


def drop_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without the passages that occur more than once."""
    others = [c for c in docs.columns if c not in ("doc_id", "text")]
    cut = repeats.remove_repeats(docs, keep=others)
    changed = {"doc_id": F.col("doc_id"), "text": F.col("text"), "n_chars": F.length("text").cast("bigint")}
    return cut.select(*[changed.get(c, F.col("row")[c]).alias(c) for c in docs.columns])


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mix of their sources takes them."""
    mixed = source_mix.mix_sources(docs, keep=docs.columns)
    return mixed.where("copies > 0").select("row", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("row.*")


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, with the byte at which each token ends."""
    return byte_pairs.encode_texts(docs, byte_pairs.read_ranks(tokenizer_file("byte_bpe_multi_50k.tiktoken")))


STAGES = [
    ("toxicity", drop_toxic),
    ("near copies", drop_near_copies),
    ("repeated passages", drop_repeats),
    ("source mix", mix),
    ("token ids", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a folder, each stored before the next."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
