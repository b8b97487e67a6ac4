"""Ready-made jobs over the tables ``documents`` and ``pages`` of a folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crawlsift.llm import block_repeats, bpe_automaton, exact, lexical_search, mixing, near, packing, prefix_trie, privacy, quality, suffixes, templates, token_files
from crawlsift.session import work_dir


def _documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def tokenizer(name: str) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Text statistics of every document and whether it is good enough to train on."""
    return quality.judged(_documents(spark, folder))


def bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them."""
    return bpe_automaton.encoded(_documents(spark, folder), tokenizer("byte_bpe_50k.json"), with_ids=False)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies in the training sequences."""
    return packing.packed(_documents(spark, folder), tokenizer("byte_bpe_50k.json"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without passages of 35 words that stand anywhere else."""
    return block_repeats.without_repeats(_documents(spark, folder), with_text=False)


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the one that stays of its exact copies."""
    return exact.exact_copies(_documents(spark, folder))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    return templates.extracted(spark.read.parquet(f"{folder}/pages.parquet"))


def ranked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return lexical_search.best_documents(_documents(spark, folder), spark.read.parquet(f"{folder}/benchmark.parquet"))


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its group of near copies."""
    return near.near_copies(_documents(spark, folder))


def repeated_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without strings of 100 bytes that started earlier."""
    return suffixes.without_repeated_bytes(_documents(spark, folder), with_text=False)


def token_id_files(spark: SparkSession, folder: str) -> DataFrame:
    """Writes the corpus as compressed token ids and reports what the files hold."""
    files = work_dir(spark, "token-files")
    token_files.write_token_files(_documents(spark, folder), files, tokenizer("word_bpe_49k.json"))
    return token_files.read_token_files(spark, files).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document the training mix takes."""
    return mixing.mixed(_documents(spark, folder))


def shared_turns(spark: SparkSession, folder: str) -> DataFrame:
    """The trie of rebuilt conversations, with what storing shared first turns once saves."""
    return prefix_trie.prefix_trie(spark.read.parquet(f"{folder}/conversations.parquet"))


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Where personal data stands in every document."""
    base = [kind.name for kind in privacy.KINDS]
    return privacy.found(_documents(spark, folder)).select(
        "doc_id", *[F.size(k).cast("long").alias(f"n_{k}") for k in base], F.sha2(privacy.span_list(base), 256).alias("base_sha256"), privacy.span_list([*base, "term"]).alias("spans")
    )
