"""Corpus jobs over a folder of tables: each reads its whole table and returns its full result."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shiprisk.llm import (language_model, licenses, mixing, neighbours, pieces, quality_classifier, quality_rules,
                          repeats, simhash, toxicity, urls)

#: Hosts and paths with a settled verdict; a rule holds for its host and all hosts below it.
URL_RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}


def read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def fold(key: str) -> Column:
    """One of five lasting parts of the documents, by a checksum of their id."""
    return F.crc32(F.col(key).cast("string")) % 5


def piece_model(path: str | None = None) -> bytes:
    """A SentencePiece model file of the driver's; tasks get its bytes."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as f:
        return f.read()


def classify_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score and verdict of every document; one document in five is held out of training."""
    docs = read(spark, tables_dir, "documents")
    network = quality_classifier.fit_classifier(docs, read(spark, tables_dir, "labels"), usable=fold("doc_id") != 0)
    return quality_classifier.score_quality(docs, network).select(
        "doc_id", (fold("doc_id") == 0).alias("held_out"), "score", "predicted")


def find_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licenses whose notice a document holds, with the share of the notice found and its place."""
    return licenses.scan_licenses(read(spark, tables_dir, "documents"))


def encode_pieces(spark: SparkSession, tables_dir: str, model_path: str | None = None) -> DataFrame:
    """Number and digest of every document's token ids, and digest of the text decoded from them."""
    return pieces.digest_round_trip(read(spark, tables_dir, "documents"), piece_model(model_path))


def score_language(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language-model and word-count log-probabilities of every document; one in five is held out of training."""
    held_out = fold("doc_id") == 1
    scored = language_model.score_texts(read(spark, tables_dir, "documents"), ~held_out)
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def search_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest other vectors of every fiftieth vector."""
    return neighbours.nearest_neighbours(read(spark, tables_dir, "embeddings"), F.col("vec_id") % 50 == 0)


def judge_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity scores of every document and whether it is rejected."""
    docs = read(spark, tables_dir, "documents")
    return toxicity.score_toxicity(docs, toxicity.fit_chain(docs, read(spark, tables_dir, "labels")))


def group_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and group of near-duplicates of every document."""
    return simhash.near_duplicates(read(spark, tables_dir, "documents"))


def filter_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each page's URL is allowed or blocked, and by which rule, if any."""
    return urls.judge_urls(read(spark, tables_dir, "pages"), URL_RULES)


def check_quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repetition and symbol counts of every document and whether the quality rules keep it."""
    docs = read(spark, tables_dir, "documents")
    return quality_rules.apply_rules(docs, quality_rules.fit_ngram_model(docs, read(spark, tables_dir, "labels")))


def mix_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words the mix takes from every document so that each source meets its target weight."""
    return mixing.mix_sources(read(spark, tables_dir, "documents"))


def remove_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of words, number of repeated words removed and digest of what is left of every document."""
    cut = repeats.remove_repeats(read(spark, tables_dir, "documents"))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
