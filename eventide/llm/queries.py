"""Jobs over a table folder: each reads whole tables, runs one operator and returns a row for each input row."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.bpe import decode_documents, encode_documents, read_ranks
from eventide.llm.contamination import find_benchmark_passages
from eventide.llm.inner_products import integer_vectors, largest_inner_products
from eventide.llm.languages import identify_languages, train_languages
from eventide.llm.near_duplicates import near_duplicates
from eventide.llm.quality import score_quality, train_quality
from eventide.llm.repeats import remove_repeats
from eventide.llm.token_counts import count_tokens
from eventide.llm.token_files import read_token_files, write_token_files
from eventide.llm.warc import read_archives, write_archives
from eventide.session import work_dir
from eventide.sources.tables import read_table


def tokenizer_file(name: str) -> Path:
    """A vocabulary in the folder that the environment names."""
    return Path(os.environ["TOKENIZER_DIR"]) / name


def fold(folds: int) -> Column:
    """The fold of a document, by its id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def quality_scores(spark: SparkSession, tables: str) -> DataFrame:
    """How likely each document is to be good text, learned from the labels of four folds in five."""
    docs = read_table(spark, tables, "documents").select("doc_id", "text")
    labels = read_table(spark, tables, "labels").where(fold(5) != 0)
    scored = score_quality(docs, train_quality(docs, labels), keep=["doc_id"])
    return scored.select("doc_id", (F.coalesce(fold(5), F.lit(1)) == 0).alias("held_out"), "score", F.when(F.col("score") >= 0.3, 1).otherwise(0).alias("predicted"))


def document_languages(spark: SparkSession, tables: str) -> DataFrame:
    """The language of each document, learned from two folds in three."""
    docs = read_table(spark, tables, "documents").select("doc_id", "text", "lang")
    models = train_languages(docs.where(fold(3) != 1))
    found = identify_languages(docs, models, keep=["doc_id"])
    return found.select("doc_id", (F.coalesce(fold(3), F.lit(0)) == 1).alias("held_out"), "lang_pred", "score", "rejected")


def document_token_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Tokens of each document in a lower-case word vocabulary, and whether they exceed a 2,048-token context."""
    docs = read_table(spark, tables, "documents").select("doc_id", "text")
    return count_tokens(docs, tokenizer_file("word_bpe_49k.json").read_text(), limit=2048, keep=["doc_id"])


def document_token_files(spark: SparkSession, tables: str) -> DataFrame:
    """All documents as one stream of token ids in binary files, and what the files hold for each document."""
    docs = read_table(spark, tables, "documents").select("doc_id", "text")
    folder = work_dir(spark, "tokens")
    index = write_token_files(docs, tokenizer_file("byte_bpe_50k.json").read_text(), folder)
    return read_token_files(index, folder).select("doc_id", "start", "n_tokens", "ids_crc32")


def benchmark_contamination(spark: SparkSession, tables: str) -> DataFrame:
    """Words of each document that lie in passages of ten words or more of the benchmark."""
    docs = read_table(spark, tables, "documents").select("doc_id", "text")
    found = find_benchmark_passages(docs, read_table(spark, tables, "benchmark"), window=10)
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.concat_ws(",", "items").cast("binary"), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def byte_level_round_trip(spark: SparkSession, tables: str) -> DataFrame:
    """Digests of each document's token ids and of the bytes decoded from them."""
    docs = read_table(spark, tables, "documents").select("doc_id", "text")
    ranks = read_ranks(str(tokenizer_file("byte_bpe_50k.tiktoken")))
    rows = decode_documents(encode_documents(docs, ranks, keep=["doc_id"]), ranks)
    return rows.select("doc_id", F.size("tokens").cast("long").alias("n_tokens"),
                       F.sha2(F.concat_ws(" ", F.col("tokens").cast("array<string>")).cast("binary"), 256).alias("ids_sha256"),
                       F.sha2("decoded", 256).alias("decoded_sha256"))


def repeated_passages(spark: SparkSession, tables: str) -> DataFrame:
    """Each document without the passages of 35 words or more that occur elsewhere too."""
    docs = read_table(spark, tables, "documents").select("doc_id", "text")
    rows = remove_repeats(docs, window=35)
    words = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " "))
    return rows.select("doc_id", "n_words", "n_removed", F.sha2(words.cast("binary"), 256).alias("kept_sha256"))


def similar_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Components of documents whose five-word shingles agree to 85 % or more."""
    return near_duplicates(read_table(spark, tables, "documents").select("doc_id", "text"), percent=85, size=5)


def page_archives(spark: SparkSession, tables: str) -> DataFrame:
    """All pages as web archives, and what the archives hold for each page."""
    pages = read_table(spark, tables, "pages")
    folder = work_dir(spark, "archives")
    chunks = read_archives(write_archives(pages, folder), folder, data=False).where("last")
    ids = pages.schema["page_id"].dataType
    return chunks.select(F.col("page").cast(ids).alias("page_id"), "payload_bytes", "payload_digest", "record_type", F.col("refers_to").cast(ids).alias("refers_to"))


def nearest_vectors(spark: SparkSession, tables: str) -> DataFrame:
    """The 20 embeddings with the largest inner products for every twentieth one, in units of 1/64."""
    vectors = integer_vectors(read_table(spark, tables, "embeddings"), scale=64)
    return largest_inner_products(vectors, F.col("id") % 20 == 0, k=20)
