"""From raw documents to mixed, tokenized training data: five stages, each written and read again as Parquet."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shiprisk.llm import mixing, pieces, quality_rules, simhash, toxicity
from shiprisk.llm.queries import piece_model, read


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the toxicity chain does not reject."""
    return toxicity.keep_clean(docs, toxicity.fit_chain(docs, read(spark, tables_dir, "labels")))


def drop_low_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return quality_rules.keep_good(docs, quality_rules.fit_ngram_model(docs, read(spark, tables_dir, "labels")))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The document with the smallest id of every group of near-duplicates, once if its row is repeated.

    An id and a hash of the text name a document, so texts that share an id, or have none, are told apart.
    """
    named = docs.withColumn("_name", F.struct("doc_id", F.xxhash64("text").alias("text_hash")))
    groups = simhash.near_duplicates(named, key="_name")
    first = groups.where("_name = component_id").groupBy("_name").agg(F.count("*").alias("n")).checkpoint()
    once = named.join(first.where("n = 1"), "_name", "left_semi")
    repeated = named.join(first.where("n > 1"), "_name", "left_semi").dropDuplicates(["_name"])
    return once.unionByName(repeated).select(*docs.columns)


def mix_to_weights(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The texts that the mix takes, repeated or cut as its quotas ask.

    An id, a source and a hash of the text name a document, so texts that share an id, or have none, are told apart.
    """
    named = docs.withColumn("_name", F.struct("doc_id", "source", F.xxhash64("text").alias("text_hash")))
    return mixing.take_words(named, mixing.mix_sources(named, key="_name"), key="_name").select(*docs.columns)


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of every text."""
    return pieces.encode_texts(docs, piece_model())


STAGES = [
    ("toxicity", drop_toxic),
    ("quality rules", drop_low_quality),
    ("near-duplicates", drop_near_duplicates),
    ("mixing", mix_to_weights),
    ("tokens", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``; what each keeps is written below the checkpoint folder."""
    docs = read(spark, sf_dir, "documents")
    folder = f"{spark.sparkContext.getCheckpointDir()}/corpus/{uuid.uuid4().hex}"
    for place, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{place}")
        docs = spark.read.parquet(f"{folder}/{place}")
    return docs
