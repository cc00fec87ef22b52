"""From raw documents to token ids for language-model training.

Each stage takes the documents that the one before it kept, as a table in the
form of ``documents``, and returns those that it keeps; the last one returns the
encoded documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.bpe import encode_documents, read_ranks
from eventide.llm.components import stored
from eventide.llm.contamination import find_benchmark_passages
from eventide.llm.languages import identify_languages, train_languages
from eventide.llm.near_duplicates import near_duplicates
from eventide.llm.queries import tokenizer_file
from eventide.llm.repeats import remove_repeats
from eventide.sources.tables import read_table


def known_language(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop documents without a letter and those that fit none of the corpus's languages.

    The languages are learned from the documents' own ``lang`` values; without any, there is
    nothing to judge by and all documents stay.
    """
    if docs.where("lang is not null and text rlike '\\\\p{L}'").isEmpty():
        return docs
    return identify_languages(docs, train_languages(docs)).where("not rejected").select(docs.columns)


def one_of_each(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keep one document of each group of near duplicates: the one with the smallest id, or one without an id if none has any.

    Rows that repeat an id, or its absence, with the same text are one document; with different
    texts they are documents of their own.
    """
    key = F.struct(F.col("doc_id").isNull().alias("absent"), "doc_id", F.md5(F.coalesce("text", F.lit("")).cast("binary")).alias("digest"))
    keyed = docs.withColumn("_document", key)
    leave = near_duplicates(keyed.select("_document", "text"), percent=80, doc_id="_document").where("not kept").select("_document").distinct()
    return keyed.join(leave, "_document", "left_anti").select(docs.columns).dropDuplicates(["doc_id", "text"])


def without_repeated_passages(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Cut passages of 35 words or more that occur elsewhere too, and count the characters anew."""
    clean = remove_repeats(docs, window=35)
    return clean.withColumn("n_chars", F.when(F.col("n_removed") > 0, F.char_length("text").cast(docs.schema["n_chars"].dataType)).otherwise(F.col("n_chars"))).select(docs.columns)


def uncontaminated(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop documents that hold a passage of ten words of the benchmark, or two of its shorter texts.

    A single short text, such as an answer of one word, also stands in documents that have nothing
    to do with the benchmark. Two different ones of five words or more, ten words together, don't
    meet by chance.
    """
    words = F.trim(F.lower(F.regexp_replace("text", r"[^0-9A-Za-z\x{80}-\x{10FFFF}]+", " ")))
    count = F.size(F.split(words, " "))
    # Long texts share the name '', short ones go by their words.
    benchmark = read_table(spark, tables, "benchmark").select("text", F.when(count >= 10, "").otherwise(words).alias("name")).where(count >= 5)
    found = find_benchmark_passages(docs, benchmark, window=10, item_id="name")
    return found.where("not array_contains(items, '') and (size(items) < 2 or n_hit < 10)").select(docs.columns)


def token_ids(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """The documents' byte-level token ids."""
    return encode_documents(docs, read_ranks(str(tokenizer_file("byte_bpe_50k.tiktoken"))), keep=["doc_id", "lang", "source"])


STAGES = [
    ("language identification", known_language),
    ("near duplicates", one_of_each),
    ("repeated passages", without_repeated_passages),
    ("benchmark decontamination", uncontaminated),
    ("byte-level encoding", token_ids),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """Apply all stages to the table ``documents``; each result is written to the checkpoint folder and read by the next stage."""
    docs = read_table(spark, tables, "documents")
    for name, stage in STAGES:
        docs = stored(spark, stage(spark, docs, tables), name.replace(" ", "-"))
    return docs
