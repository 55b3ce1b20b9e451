"""Corpus jobs over a folder of tables; each takes (spark, data_dir) and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadstar.llm import byte_pairs, decision_list, near_copies, neighbour_votes, repeats, shared_lines, source_mix, token_files, toxicity, vector_links
from roadstar.llm.tables import held_out
from roadstar.session import run_folder


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    """Path of a tokenizer's file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a weighted mix of all sources takes."""
    return source_mix.mix_sources(table(spark, data_dir, "documents"))


def token_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token files and list what the files hold."""
    with open(tokenizer_file("byte_bpe_50k.json"), encoding="utf-8") as f:
        tokenizer = f.read()
    path = run_folder(spark, "token-files")
    token_files.write_token_files(table(spark, data_dir, "documents"), path, tokenizer, end_id=2)
    return token_files.read_token_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode all documents, decode the ids, and give a digest of both."""
    ranks = byte_pairs.read_ranks(tokenizer_file("byte_bpe_multi_50k.tiktoken"))
    encoded = byte_pairs.encode_texts(table(spark, data_dir, "documents"), ranks).drop("token_ends")
    return byte_pairs.decode_tokens(encoded, ranks).select(
        "doc_id",
        (F.octet_length("token_ids") / 4).cast("bigint").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of every document and whether the learned quality rules keep it."""
    kept, _ = decision_list.quality_rules(table(spark, data_dir, "documents"), table(spark, data_dir, "labels"))
    return kept


def document_quality_votes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document by its nearest labelled neighbours."""
    docs = table(spark, data_dir, "documents")
    model = neighbour_votes.train_quality(docs, table(spark, data_dir, "labels"))
    return _scored(neighbour_votes.score_quality(docs, model), "quality_score", neighbour_votes.THRESHOLD)


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document by compression distance."""
    docs = table(spark, data_dir, "documents")
    model = toxicity.train_toxicity(docs, table(spark, data_dir, "labels"))
    return _scored(toxicity.score_toxicity(docs.select("doc_id", "text"), model), "toxicity", toxicity.THRESHOLD)


def _scored(scores: DataFrame, column: str, threshold: float) -> DataFrame:
    """Scores with the decision at a threshold, and whether the row's label was held out."""
    score = F.col(column)
    return scores.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), score.alias("score"),
                         (score >= threshold).cast("int").alias("predicted"))


def near_copy_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The class of near copies that each document belongs to."""
    return near_copies.near_copy_classes(table(spark, data_dir, "documents"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document repeats elsewhere, and a digest of the words that stay."""
    cut = repeats.remove_repeats(table(spark, data_dir, "documents"))
    words = F.trim(F.regexp_replace("text", r"[\x20\x09-\x0D]+", " "))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2(words, 256).alias("kept_sha256"))


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and components of near-duplicate embeddings."""
    return vector_links.vector_links(table(spark, data_dir, "embeddings"))


def lines_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many lines each document shares with many others, and a digest of the lines that stay."""
    return shared_lines.drop_shared_lines(table(spark, data_dir, "documents")).select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
