"""Report queries for the corpus operators. Each takes a Spark session and a directory of Parquet tables.

The input tables are ``documents``, ``labels`` (``doc_id``, ``quality``), ``benchmark`` and ``pages``. Reports contain
digests instead of texts and token ids; call the operators directly to get the full values.
"""

from __future__ import annotations

import os
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vetlake.llm.corpus import split_words
from vetlake.llm.decontamination import find_contamination
from vetlake.llm.jaccard_join import find_near_duplicate_groups
from vetlake.llm.language_id import fit_language_model, identify_languages
from vetlake.llm.license_scan import scan_licenses
from vetlake.llm.line_dedup import report_template_lines
from vetlake.llm.packing import pack_pieces
from vetlake.llm.quality_classifier import fit_quality_model, profile_documents
from vetlake.llm.quality_rules import evaluate_quality
from vetlake.llm.substring_dedup import remove_repeated_passages
from vetlake.llm.tokenising import tokenise_documents
from vetlake.llm.warc import deduplicate_archives, resolve_revisits, write_archives
from vetlake.sources.scratch import scratch_folder

TOKENIZER_FILE = "byte_bpe_50k.json"
END_OF_DOCUMENT_ID = 1
QUALITY_THRESHOLD = 0.3


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def language_id(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language. A third of the documents are ``held_out`` from training to measure accuracy."""
    docs = read_table(spark, folder, "documents")
    held_out = _in_fold(1, of=3)
    predictions_df = identify_languages(
        docs, fit_language_model(docs.filter(~held_out))
    )
    return predictions_df.select(
        "doc_id", held_out, "lang_pred", "score", F.size("spans").alias("n_spans")
    )


def decontamination(spark: SparkSession, folder: str) -> DataFrame:
    """Report how many of each document's words are covered by benchmark 10-grams, and which items they match."""
    contamination_df = find_contamination(
        read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark")
    )
    return contamination_df.selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(concat_ws(',', sort_array(CAST(item_ids AS array<string>))), 256) AS items_sha256",
        "n_hit > 0 AS contaminated",
    )


def warc_revisits(spark: SparkSession, folder: str) -> DataFrame:
    """Write the pages to WARC archives, deduplicate the archives, and report each page as read back from them."""
    with scratch_folder(spark, "crawled") as crawled_dir, scratch_folder(
        spark, "deduplicated"
    ) as deduplicated_dir:
        write_archives(
            read_table(spark, folder, "pages"), crawled_dir, datetime.now(UTC)
        )
        deduplicate_archives(spark, crawled_dir, deduplicated_dir)
        resolved_df = resolve_revisits(spark, deduplicated_dir)
    return resolved_df.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def packing(spark: SparkSession, folder: str) -> DataFrame:
    """Report the position of each document chunk in the packed 2048-token training sequences."""
    return build_packing_manifest(read_table(spark, folder, "documents"))


def substring_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's removed word count and a digest of its remaining text.

    A word is removed if it is in a 50-word passage that also occurs in an earlier document.
    """
    kept_sha256 = F.sha2(F.concat_ws(" ", split_words("text")), 256).alias(
        "kept_sha256"
    )
    deduplicated_df = remove_repeated_passages(read_table(spark, folder, "documents"))
    return deduplicated_df.select("doc_id", "n_words", "n_removed", kept_sha256)


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's basic text metrics and whether it passes the weighted vote of the quality rules."""
    metric_cols = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    scored_df = evaluate_quality(read_table(spark, folder, "documents"))
    return scored_df.select("doc_id", *metric_cols, "base_failed", "kept", "p_good")


def license_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's confirmed licenses as a comma-separated string, with the supporting findings as JSON."""
    return scan_licenses(read_table(spark, folder, "documents")).selectExpr(
        "doc_id",
        "concat_ws(',', licenses) AS licenses",
        "n_blocks",
        "bigint(size(findings)) AS n_findings",
        "to_json(findings) AS findings",
    )


def jaccard_join(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's near-duplicate group.

    Groups are the connected components of pairs whose five-word shingles have a Jaccard similarity of at least 0.75.
    """
    return find_near_duplicate_groups(read_table(spark, folder, "documents"))


def line_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Report the boilerplate lines dropped from each document, their count, and a digest of the remaining text."""
    return report_template_lines(read_table(spark, folder, "documents")).selectExpr(
        "doc_id",
        "n_lines",
        "bigint(size(dropped_lines)) AS n_dropped",
        "array_join(CAST(dropped_lines AS array<string>), ',') AS dropped_lines",
        "sha2(coalesce(text, ''), 256) AS kept_sha256",
    )


def quality_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's quality score. The labels of a fifth of the documents are ``held_out`` from training."""
    profiles_df = profile_documents(read_table(spark, folder, "documents"))
    score = fit_quality_model(profiles_df, read_trusted_ids(spark, folder)).score(
        F.col("profile")
    )
    scored_df = profiles_df.select("doc_id", _in_fold(0, of=5), score.alias("score"))
    return scored_df.withColumn(
        "predicted", (F.col("score") >= QUALITY_THRESHOLD).cast("int")
    )


def read_trusted_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ids of documents that are labelled good and not held out. Negative labels are never used."""
    return (
        read_table(spark, folder, "labels")
        .filter((F.col("quality") == 1) & ~_in_fold(0, of=5))
        .select("doc_id")
    )


def build_packing_manifest(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return one row per packed chunk, with a checksum instead of its token ids.

    ``tokenizer_dir`` defaults to the ``TOKENIZER_DIR`` environment variable.
    """
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    chunks_df = tokenise_documents(docs, tokenizer_path, END_OF_DOCUMENT_ID)
    return pack_pieces(
        chunks_df.select(
            "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens"
        )
    )


def _in_fold(fold: int, of: int) -> Column:
    """Check whether ``doc_id`` hashes to ``fold`` out of ``of`` folds. A null ``doc_id`` belongs to no fold."""
    return (
        (F.crc32(F.col("doc_id").cast("string").cast("binary")) % of)
        .eqNullSafe(fold)
        .alias("held_out")
    )
