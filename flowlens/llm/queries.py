"""Jobs over a tables folder: each applies one operator to a whole table and returns its digest."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlens.llm.alignment import align_tokenizers
from flowlens.llm.bpe import encode_and_decode
from flowlens.llm.credentials import KINDS, find_credentials
from flowlens.llm.main_text import extract_main_text
from flowlens.llm.mixing import mix_sources
from flowlens.llm.near_documents import link_near_documents
from flowlens.llm.near_vectors import link_near_vectors
from flowlens.llm.pieces import tokenizer_file
from flowlens.llm.quality_rules import add_signals, judge_quality
from flowlens.llm.repeated_passages import remove_repeated_passages
from flowlens.llm.token_counts import count_tokens
from flowlens.llm.token_files import new_folder, read_token_files, write_token_files
from flowlens.llm.vector_codes import codebooks_checksum, compress_vectors


def read(spark: SparkSession, tables: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables}/{name}.parquet")


def token_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Tokens of every document, and whether they exceed a 2048-token context."""
    return count_tokens(read(spark, tables, "documents"), tokenizer_file("word_bpe_49k.json"))


def document_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Word and repetition counts of every document and whether the quality rules keep it."""
    docs = read(spark, tables, "documents").select("doc_id", "text", "lang")
    signals = add_signals(docs).withColumn("doc", F.struct("doc.doc_id", "doc.lang")).checkpoint()
    return judge_quality(signals, read(spark, tables, "labels")).select(
        "doc.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"
    )


def vector_links(spark: SparkSession, tables: str) -> DataFrame:
    """Near-duplicate links and components of all embeddings."""
    return link_near_vectors(read(spark, tables, "embeddings"))


def page_texts(spark: SparkSession, tables: str) -> DataFrame:
    """Main text of every web page."""
    return extract_main_text(read(spark, tables, "pages"))


def stored_token_ids(spark: SparkSession, tables: str) -> DataFrame:
    """Write the token ids of all documents to files, read them back and give each document's place and checksum."""
    folder = new_folder(spark, "token-files")
    write_token_files(read(spark, tables, "documents"), tokenizer_file("byte_bpe_50k.json"), folder, end_id=2)
    return read_token_files(spark, folder).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def document_credentials(spark: SparkSession, tables: str) -> DataFrame:
    """Credentials found in every document: counts by kind and their places."""

    def places(spans):
        return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")

    fixed = F.filter("spans", lambda x: x["kind"] != KINDS[3])
    counts = (
        F.size(F.filter("spans", lambda x: x["kind"] == "assign")).cast("long").alias("n_assign"),
        F.size(F.filter("spans", lambda x: x["kind"] == "access")).cast("long").alias("n_access"),
        F.size(F.filter("spans", lambda x: x["kind"] == "hex")).cast("long").alias("n_hex"),
    )
    return find_credentials(read(spark, tables, "documents")).select(
        "doc_id", *counts, F.sha2(places(fixed), 256).alias("base_sha256"), places(F.col("spans")).alias("spans")
    )


def document_token_ids(spark: SparkSession, tables: str) -> DataFrame:
    """Checksums of every document's token ids and of the text decoded from them."""
    coded = encode_and_decode(read(spark, tables, "documents"), tokenizer_file("word_bpe_49k.json"))
    return coded.select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def source_mix(spark: SparkSession, tables: str) -> DataFrame:
    """Words that a mix by source weights takes of every document."""
    return mix_sources(read(spark, tables, "documents"))


def document_links(spark: SparkSession, tables: str) -> DataFrame:
    """Near-duplicate components of all documents."""
    return link_near_documents(read(spark, tables, "documents"))


def token_alignment(spark: SparkSession, tables: str) -> DataFrame:
    """How the tokens of a byte-level and a piece tokenizer line up in every document."""
    return align_tokenizers(
        read(spark, tables, "documents"), tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model")
    )


def vector_codes(spark: SparkSession, tables: str) -> DataFrame:
    """Codes of 16 bytes for all embeddings, with their errors and the codebooks' checksum."""
    codes, codebooks = compress_vectors(read(spark, tables, "embeddings"))
    return codes.withColumn("codebooks_sha256", F.lit(codebooks_checksum(codebooks)))


def passages_removed(spark: SparkSession, tables: str) -> DataFrame:
    """Words of every document that an earlier one holds in the same passage, and a checksum of the rest."""
    return remove_repeated_passages(read(spark, tables, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256")
    )
