"""Corpus jobs over a table folder: each takes the session and the folder and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stagewise.llm import (
    credential_links,
    exact_dedup,
    host_trust,
    interpolated_lm,
    near_dedup,
    packing,
    pair_ranking,
    prefix_tokens,
    quality_rules,
    simhash,
    source_mixing,
)
from stagewise.llm.chunk_tokens import tokenizer_json

#: Address rules: a host, which stands for its subdomains, and the start of a path.
ADDRESS_RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}

LABEL_FOLDS = 5


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """When to read every document, so that no source is repeated more than half as often again."""
    return source_mixing.mixing_order(_table(spark, root, "documents"))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Counts of every document and whether it passes the quality rules."""
    return quality_rules.judged(_table(spark, root, "documents"), _table(spark, root, "labels")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "anomaly")


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Where every piece of every document lies in the training sequences, with a checksum of its ids."""
    pieces = packing.pieces(_table(spark, root, "documents"), tokenizer_json())
    return packing.packed(pieces.withColumn("ids_crc32", F.crc32("token_ids")).drop("token_ids")).select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")


def page_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Which web pages to keep by their address."""
    return host_trust.judged(_table(spark, root, "pages"), ADDRESS_RULES)


def document_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Exact token count of every document, whether it exceeds one training sequence, and how many whole words fit in one."""
    return prefix_tokens.counted(_table(spark, root, "documents"), tokenizer_json()).select(
        "doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > packing.SEQUENCE_TOKENS).alias("over_limit"),
        prefix_tokens.words_within(F.col("prefix_tokens"), packing.SEQUENCE_TOKENS).alias("words_within_limit"))


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Credentials in every document: how many of each kind, and where."""
    found = credential_links.credentials(_table(spark, root, "documents"))
    return found.select(
        "doc_id", *[credential_links.of_kind(F.col("strong"), kind).alias(f"n_{kind}") for kind in ("assign", "access", "hex")],
        F.sha2(credential_links.listed(F.col("strong")), 256).alias("base_sha256"),
        credential_links.listed(F.array_sort(F.concat("strong", "linked"))).alias("spans"))


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """The group of near copies that every document belongs to."""
    return near_dedup.near_groups(_table(spark, root, "documents"))


def document_ranking(spark: SparkSession, root: str) -> DataFrame:
    """Quality score of every document, learned from four fifths of the labels."""
    documents, labels = _table(spark, root, "documents"), _table(spark, root, "labels")

    def held_out(doc_id: str) -> Column:
        return F.crc32(F.coalesce(F.col(doc_id).cast("string"), F.lit(""))) % LABEL_FOLDS == 0

    return pair_ranking.scored(documents, labels.where(~held_out("doc_id"))).select(
        "doc_id", held_out("doc_id").alias("held_out"), "score", "predicted")


def document_likelihood(spark: SparkSession, root: str) -> DataFrame:
    """Log probability of every document under a unigram and an interpolated bigram model."""
    return interpolated_lm.scored(_table(spark, root, "documents"))


def exact_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """The group of equal texts that every document belongs to."""
    return exact_dedup.grouped_copies(_table(spark, root, "documents")).select(
        "doc_id", "keep_id", "group_size", "kept", "text_sha256")


def similar_documents(spark: SparkSession, root: str) -> DataFrame:
    """The SimHash fingerprint of every document, in hexadecimal digits, and the group of similar ones that it belongs to."""
    return simhash.similar_texts(_table(spark, root, "documents")).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
