"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the output of the previous stage and the input table directory. Every stage but the
last preserves its input columns, regardless of their names. All stages process long texts without truncation and return
an empty DataFrame for empty input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vetlake.llm.corpus import stored_steps
from vetlake.llm.decontamination import drop_contaminated
from vetlake.llm.jaccard_join import drop_near_duplicates
from vetlake.llm.line_dedup import drop_template_lines
from vetlake.llm.quality_classifier import (
    fit_quality_model,
    filter_by_quality,
    profile_documents,
)
from vetlake.llm.queries import (
    QUALITY_THRESHOLD,
    build_packing_manifest,
    read_table,
    read_trusted_ids,
)
from vetlake.llm.words import NON_WHITESPACE_PATTERN
from vetlake.sources.scratch import materialise


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop null and blank texts, and documents scored as low quality by a classifier fitted on the trusted set.

    Scores depend only on the text, so null ids have no effect and duplicate rows are kept or dropped together.
    """
    model = fit_quality_model(profile_documents(docs), read_trusted_ids(spark, sf_dir))
    return filter_by_quality(docs, model, QUALITY_THRESHOLD)


def remove_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove boilerplate lines, drop documents left empty and recompute ``n_chars``.

    Lines shared by a large group of near-duplicates look like boilerplate, so each line is kept in the first text that
    contains it, leaving one complete version of the group. Null and blank texts are also dropped. Duplicate rows count
    as one text and are treated identically, and null ids sort last.
    """
    cleaned = drop_template_lines(docs, keep_first=True).filter(
        F.col("text").rlike(NON_WHITESPACE_PATTERN)
    )
    return cleaned.withColumns(
        {
            name: F.length("text").cast(dtype)
            for name, dtype in docs.dtypes
            if name == "n_chars"
        }
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest ``doc_id`` in each near-duplicate group.

    Null ids sort last, and only one of any tied or duplicate rows is kept. Null and blank texts belong to no group and
    are always kept.
    """
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item, or contain a shorter item in full.

    Null and empty texts are kept. Matching depends only on the text, so duplicate rows are kept or dropped together.
    """
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return a manifest mapping each document chunk to its position in the training sequences.

    A null or empty text counts as one token. Every row is packed, including duplicates and rows with a null id.
    """
    return build_packing_manifest(docs)


STAGES = [
    ("quality_classifier", filter_quality),
    ("line_dedup", remove_boilerplate),
    ("jaccard_join", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materialising each result as Parquet in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    *cleaning_stages, (_, last_stage) = STAGES
    with stored_steps(spark) as store:
        for _, stage in cleaning_stages:
            docs = store(stage(spark, docs, sf_dir))
        return materialise(last_stage(spark, docs, sf_dir))
