"""Reports that run the operators with default settings on the documents in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tremora.llm import (
    bpe,
    language_id,
    language_model,
    packing,
    quality,
    simhash,
    substrings,
)
from tremora.llm.corpus import read_documents
from tremora.llm.expressions import hex_digits, in_fold
from tremora.llm.licenses import LicenseScanner

END_ID = 1


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token ids and decoded text."""
    round_trip_col = bpe.round_trip("text", bpe.load_vocabulary()).alias("coded")
    return (
        read_documents(spark, data_dir)
        .select("doc_id", round_trip_col)
        .selectExpr(
            "doc_id",
            "bigint(size(coded.ids)) AS n_tokens",
            "sha2(array_join(CAST(coded.ids AS array<string>), ','), 256) AS ids_sha256",
            "sha2(coded.decoded, 256) AS decoded_sha256",
        )
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's primary license (null if none is found) and all detected licenses."""
    matches = LicenseScanner.of(spark).scan("text").alias("matches")
    return (
        read_documents(spark, data_dir)
        .select("doc_id", matches)
        .selectExpr(
            "doc_id",
            "get(matches, 0).license AS license",
            "get(matches, 0).dice AS dice",
            "bigint(size(matches)) AS n_licenses",
            "array_join(matches.license, ',') AS licenses",
        )
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's statistics and whether it passes the fixed rules and outlier test."""
    leading_cols = ["doc_id", *quality.STATISTICS[:5], "base_failed", "kept"]
    assessed_df = quality.assess_quality(read_documents(spark, data_dir))
    return assessed_df.select(*dict.fromkeys([*leading_cols, *assessed_df.columns]))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the minimum id in its near-duplicate group."""
    groups_df = simhash.find_near_duplicate_groups(read_documents(spark, data_dir))
    return groups_df.withColumn("fingerprint", hex_digits(F.col("fingerprint")))


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document piece's position in the packed sequences and a checksum of its ids."""
    pieces = packing.split_into_pieces(
        read_documents(spark, data_dir), bpe.load_vocabulary(), END_ID
    )
    return packing.pack_pieces(pieces).selectExpr(
        "doc_id",
        "start",
        "length",
        "crc32(ids) ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log probability under a model trained on six of seven folds."""
    held_out = in_fold("doc_id", 2, 7).alias("held_out")
    documents = read_documents(spark, data_dir).select("doc_id", held_out, "text")
    model = language_model.train(documents.filter("NOT held_out"))
    train_tokens = F.lit(model.n_tokens).cast("long").alias("train_tokens")
    return language_model.score(documents, model).select(
        "doc_id", "held_out", "n_tokens", "n_known", train_tokens, "base_score", "score"
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language using filters trained on three of four folds."""
    documents = read_documents(spark, data_dir).withColumn(
        "held_out", in_fold("doc_id", 2, 4)
    )
    filters = language_id.train_language_filters(documents.filter("NOT held_out"))
    prediction = language_id.identify_language("text", filters).alias("found")
    return documents.select("doc_id", "held_out", prediction).select(
        "doc_id", "held_out", "found.*"
    )


def texts_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each text without previously seen spans, with counts of removed spans and characters."""
    marked_df = substrings.mark_duplicate_spans(
        read_documents(spark, data_dir).select("doc_id", "text")
    )
    cleaned_text = substrings.remove_spans(F.col("text"), F.col("repeats"))
    return marked_df.withColumn("cleaned", cleaned_text).selectExpr(
        "doc_id",
        "cleaned AS text",
        "bigint(size(repeats)) AS n_removed_spans",
        "bigint(nvl(length(text) - length(cleaned), 0)) AS removed_chars",
    )
