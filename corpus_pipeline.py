"""From raw documents to packed training sequences.

Toxic documents go, then lines that many documents share, then near-duplicates; what is left
is mixed to the sources' target weights and packed. Each stage reads all that the one before
it wrote.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shiprisk.llm.common import by_shuffle, store
from shiprisk.llm.lines import drop_common_lines
from shiprisk.llm.mixing import length_odds, mix_sources
from shiprisk.llm.near_duplicates import near_duplicates
from shiprisk.llm.packing import pack_documents
from shiprisk.llm.toxicity import find_toxic_passages, fit_toxicity, in_training
from shiprisk.sources.tables import read_table

TOXIC_FROM = 0.7


def reject_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose passages make a toxic label unlikely."""
    model = fit_toxicity(docs, read_table(spark, sf_dir, "labels").filter(in_training()))
    return find_toxic_passages(docs, model).filter(F.col("toxicity") < TOXIC_FROM).select(*docs.columns)


def drop_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the lines that ten or more of them share."""
    kept = drop_common_lines(docs)
    return kept.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of every group of near-duplicates. Rows are told apart by id and text, so
    missing and repeated ids do no harm."""
    keyed = docs.select(F.struct(*docs.columns).alias("document"), F.xxhash64("doc_id", "text").alias("row_key"), "text")
    kept = near_duplicates(keyed, key="row_key").filter("kept").select(F.col("doc_id").alias("row_key")).distinct()
    return keyed.join(by_shuffle(kept), "row_key", "left_semi").dropDuplicates(["row_key"]).select("document.*")


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each document as often as its source's target weight calls for; longer ones have better odds."""
    copies = F.array_repeat(F.struct(*docs.columns), F.col("copies").cast("int"))
    return mix_sources(docs, odds=length_odds()).select(F.explode(copies).alias("document")).select("document.*")


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sequences of 2048 tokens, with the token ids to train on."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), with_ids=True)


STAGES = [
    ("toxicity", reject_toxic),
    ("line dedup", drop_shared_lines),
    ("near dedup", keep_one_of_each),
    ("source mix", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
