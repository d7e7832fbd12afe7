"""Each operator applied to the stored tables of a folder."""

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waymark.llm.bpe import read_ranks, token_digests
from waymark.llm.fingerprint import compare_edits
from waymark.llm.line_dedup import repeated_lines
from waymark.llm.long_repeats import remove_long_repeats
from waymark.llm.minhash import near_duplicates
from waymark.llm.mixing import plan_mix
from waymark.llm.quality import judge_quality
from waymark.llm.sharding import shard_of, shard_records
from waymark.llm.storage import prepare_storage
from waymark.llm.text import word_count
from waymark.llm.url_filter import judge_pages
from waymark.llm.vector_search import top_products
from waymark.llm.warc import page_key, read_archives, write_archives
from waymark.sources.tables import read_table

SHARDS = 16


def mixed_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document a mix of all sources takes."""
    docs = read_table(spark, tables_dir, "documents")
    sized = docs.select("doc_id", "source", word_count(F.col("text")).alias("n_words"))
    planned = plan_mix(sized, size=F.col("n_words"))
    return planned.select("document.doc_id", "size", "source_size", "target", "taken")


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five best matches of every fiftieth vector among all others."""
    vectors = read_table(spark, tables_dir, "embeddings")
    return top_products(vectors, F.col("vec_id") % 50 == 0)


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of all documents, compared with an edited form and with their neighbour."""
    return compare_edits(read_table(spark, tables_dir, "documents"))


def judged_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A verdict for the URL of every page."""
    return judge_pages(read_table(spark, tables_dir, "pages"))


def sharded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The shard and slot of every document, and its shard after one more is added."""
    text = F.coalesce("text", F.lit(""))
    docs = read_table(spark, tables_dir, "documents").select(
        "doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("key").alias("law"),
        shard_of(F.col("doc_id"), [1] * (SHARDS + 1)).alias("grown_shard"),
    )
    return shard_records(docs, "doc_id", [1] * SHARDS).select(
        "doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard"
    )


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near copies that every document belongs to, and the one kept of each."""
    return near_duplicates(read_table(spark, tables_dir, "documents"))


def tokenised_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number and hash of every document's token ids, and the hash of what they decode to.

    The vocabulary is the 50k byte-level one in the folder ``TOKENIZER_DIR``.
    """
    ranks = read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    return token_digests(read_table(spark, tables_dir, "documents").select("doc_id", "text"), ranks)


def judged_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Perplexity of every document under a model of trusted text, and whether it passes."""
    return judge_quality(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"))


def documents_with_repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The line numbers, from 0, that fuzzy line deduplication removes from each document."""
    docs = read_table(spark, tables_dir, "documents")
    removed = repeated_lines(docs).groupBy("doc").agg(F.sort_array(F.collect_set("line_no")).alias("removed_lines"))
    rows = docs.select("doc_id").join(removed, F.col("doc_id") == F.col("doc"), "left")
    lines = F.coalesce("removed_lines", F.array().cast("array<bigint>"))
    return rows.select("doc_id", F.size(lines).alias("n_removed"), lines.alias("removed_lines"))


def documents_without_long_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What removing all repeated 400-byte passages takes from every document."""
    kept = remove_long_repeats(read_table(spark, tables_dir, "documents"))
    removed = F.col("n_bytes") - F.octet_length("kept")
    return kept.select("doc_id", "n_bytes", removed.alias("n_removed"), "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What WARC archives of all pages hold, as read back from them."""
    path = f"{prepare_storage(spark)}/warc-{uuid.uuid4().hex}"
    write_archives(read_table(spark, tables_dir, "pages"), path)
    records, _ = read_archives(spark, path)
    return records.select(
        page_key(F.col("record_id")).alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        page_key(F.col("refers_to")).alias("refers_to"),
    )
