"""Training-corpus pipeline: documents in, token ids out, each stage stored before the next."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlens.llm.bpe import encode_and_decode
from flowlens.llm.credentials import mask_credentials
from flowlens.llm.mixing import mixed_documents
from flowlens.llm.near_documents import link_near_documents
from flowlens.llm.pieces import tokenizer_file
from flowlens.llm.quality_rules import add_signals, judge_quality
from flowlens.llm.token_files import new_folder


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality rules reject."""
    folder = new_folder(spark, "signals")
    add_signals(docs).write.parquet(folder)  # measured once, read for the cutoffs and for the verdicts
    judged = judge_quality(spark.read.parquet(folder), spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return judged.where("kept").select("doc.*")


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates."""
    dropped = link_near_documents(docs).where("NOT kept").select(F.col("doc_id").alias("_dropped"))
    return docs.join(dropped, F.col("doc_id") == F.col("_dropped"), "left_anti")


def hide_credentials(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials in the texts."""
    return mask_credentials(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat, cut or drop documents so that the sources meet their target weights."""
    return mixed_documents(docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document of the mix."""
    coded = encode_and_decode(docs, tokenizer_file("word_bpe_49k.json"))
    return coded.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), "ids")


STAGES = [
    ("quality rules", keep_good),
    ("near duplicates", keep_one_of_each),
    ("credentials", hide_credentials),
    ("source mix", mix),
    ("token ids", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents; each result is stored in the shared folder and read again."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        folder = new_folder(spark, "corpus")
        stage(spark, docs, sf_dir).write.parquet(folder)
        docs = spark.read.parquet(folder)
    return docs
