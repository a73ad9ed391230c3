"""Extract structured events from OCR text and model responses.

A *document* is an ingested asset with its text. An *extracted* document also has a ``status`` and, when
the status is ``ok``, the nine event fields.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vetlake.functions import files, labels
from vetlake.functions.binding import let, record, expand_struct
from vetlake.functions.prompts import extraction_prompt, parse_extraction_reply
from vetlake.functions.text import has_text, normalise_labels
from vetlake.operators.groups import max_row_per_key
from vetlake.operators.uploads import filter_accepted_uploads

SCAN_ORDER = ("processed_at", "scan_id")
EVENT_FIELDS = (
    "event_type",
    "event_date",
    "title",
    "provider_name",
    "diagnoses",
    "procedures",
    "vaccines",
    "medications",
    "notes",
)


def get_latest_scans(scans: DataFrame, *columns: str) -> DataFrame:
    """Return the latest scan per asset: ``asset_id``, ``processed_at``, ``scan_id`` and the given ``columns``."""
    return max_row_per_key(
        scans.select("asset_id", *SCAN_ORDER, *columns), ["asset_id"], SCAN_ORDER
    )


def route_documents(ingested_assets: DataFrame, scans: DataFrame) -> DataFrame:
    """Join each ingested PDF to the timestamp, id, ``ocr_text`` and ``model_response`` of its latest scan.

    No asset is dropped. Other asset types and unscanned PDFs pass through with empty text.
    """
    pdf_scans = get_latest_scans(scans, "ocr_text", "model_response").withColumn(
        "asset_type", F.lit("pdf")
    )
    return ingested_assets.join(pdf_scans, ["asset_id", "asset_type"], "left").fillna(
        {"ocr_text": ""}
    )


def parse_extractions(scans: DataFrame) -> DataFrame:
    """Parse each ``model_response`` into a ``status`` column and the event fields."""
    return scans.select(
        "*", expand_struct(parse_extraction_reply(F.col("model_response")))
    )


def extract_from_replies(documents: DataFrame) -> DataFrame:
    """Extract events from model responses. A response to empty text is a hallucination and gets status ``no_text``."""
    has_ocr_text = has_text(F.col("ocr_text"))
    parsed = parse_extractions(
        documents.withColumn(
            "model_response", F.when(has_ocr_text, F.col("model_response"))
        )
    )
    return parsed.withColumn(
        "status", F.when(has_ocr_text, F.col("status")).otherwise("no_text")
    )


def decode_text_uploads(uploads: DataFrame) -> DataFrame:
    """Decode accepted plain-text uploads into documents. The text is null if the content is not valid UTF-8."""
    text_files = filter_accepted_uploads(uploads).filter(
        files.file_suffix(F.col("filename")) == "txt"
    )
    with_text = text_files.withColumn(
        "ocr_text", F.try_validate_utf8(F.col("content").cast("string"))
    )
    return with_text.withColumnRenamed("size_bytes", "file_size_bytes").drop(
        "content", "path"
    )


def extract_from_labels(documents: DataFrame) -> DataFrame:
    """Extract events using label rules. The status is ``ok``, ``unreadable``, ``no_date`` or ``no_title``."""
    return documents.select(
        "*", expand_struct(_extract_validated_event(F.col("ocr_text")))
    )


def _extract_validated_event(text: Column) -> Column:
    def validate_event(event: Column) -> Column:
        status = (
            F.when(text.isNull(), "unreadable")
            .when(event["event_date"].isNull(), "no_date")
            .when(event["title"].isNull(), "no_title")
            .otherwise("ok")
        )
        is_ok = status == "ok"
        return record(
            status=status, **{name: F.when(is_ok, event[name]) for name in EVENT_FIELDS}
        )

    return let(labels.labelled_event(text), validate_event)


def attach_lineage(extracted: DataFrame) -> DataFrame:
    """Keep successful extractions, with their ``pet_id``, and rename ``asset_id`` to ``source_doc_id``."""
    return extracted.filter(F.col("status") == "ok").withColumnRenamed(
        "asset_id", "source_doc_id"
    )


def extract_structured_records(scans: DataFrame) -> DataFrame:
    """Apply the label rules to each scan that has text, keeping incomplete events."""
    return scans.filter(has_text(F.col("ocr_text"))).select(
        "scan_id", expand_struct(labels.labelled_event(F.col("ocr_text")))
    )


def extract_entities(scans: DataFrame) -> DataFrame:
    """Return one row per labelled value in each scan. ``confidence`` is null because extraction is rule-based."""
    entities = scans.select(
        "scan_id", "asset_id", F.inline(labels.entities(F.col("ocr_text")))
    )
    return entities.withColumn("confidence", F.lit(None).cast("double"))


def build_extraction_prompts(scans: DataFrame) -> DataFrame:
    """Build one extraction prompt per asset from the full text of its latest scan."""
    text = F.coalesce("ocr_text", F.lit(""))
    return get_latest_scans(scans, "ocr_text").select(
        "asset_id",
        "scan_id",
        F.length(text).alias("text_chars"),
        extraction_prompt(text).alias("prompt"),
    )


def score_extractions(scans: DataFrame) -> DataFrame:
    """Score each valid response by the fraction of its values found in the OCR text, and list the unsupported ones.

    A low score suggests a hallucinated response or OCR errors.
    """
    valid = parse_extractions(scans).filter(F.col("status") == "ok")
    return valid.select("scan_id", "model_version", expand_struct(_grounding_score()))


def _grounding_score() -> Column:
    """Build a struct of ``n_values``, ``unsupported`` and ``confidence`` from a row's event fields and ``ocr_text``."""
    scalar_values = F.array(F.col("event_date").cast("string"), "provider_name")
    claims = normalise_labels(
        F.concat(
            scalar_values, "diagnoses", "procedures", "vaccines", "medications.name"
        )
    )

    def score_claims(inputs: Column) -> Column:
        n_values = F.size(inputs["claims"])
        unsupported = F.filter(
            inputs["claims"], lambda claim: ~inputs["text"].contains(claim)
        )
        confidence = (n_values - F.size(unsupported)) / n_values
        return record(n_values=n_values, unsupported=unsupported, confidence=confidence)

    return let(
        record(claims=claims, text=F.lower(F.coalesce("ocr_text", F.lit("")))),
        score_claims,
    )


def select_best_extractions(ingested_assets: DataFrame, scans: DataFrame) -> DataFrame:
    """Extract an event from each ingested asset's latest scan that has text and a valid model response.

    Falls back to label rules on the latest text. ``extraction_confidence`` is computed as in ``score_extractions``
    and is null for rule-based extractions. An asset without any text gets status ``no_text``.
    """
    reply = parse_extraction_reply(F.col("model_response"))
    text_scans = scans.filter(has_text(F.col("ocr_text"))).select(
        "asset_id", *SCAN_ORDER, "ocr_text", "model_response"
    )
    validated = text_scans.withColumn("is_valid", reply["status"] == "ok")
    best_scans = max_row_per_key(validated, ["asset_id"], ["is_valid", *SCAN_ORDER])
    event = F.when(F.col("is_valid"), reply).otherwise(
        _extract_validated_event(F.col("ocr_text"))
    )
    extracted = ingested_assets.join(best_scans, "asset_id", "left").select(
        "*", expand_struct(event)
    )
    return extracted.replace("unreadable", "no_text", "status").withColumn(
        "extraction_confidence",
        F.when(F.col("is_valid"), _grounding_score()["confidence"]),
    )


def recover_failed_extractions(scans: DataFrame) -> DataFrame:
    """Return the best fallback event for each asset whose latest scan failed extraction.

    ``outcome`` is ``earlier_reply`` if an earlier scan succeeded, else ``rules`` if label rules extract an event
    from the latest text, else ``failed``. Scans are parsed before aggregating, so the OCR text is not shuffled.
    """
    has_ocr_text = has_text(F.col("ocr_text"))
    sort_key = F.struct(*SCAN_ORDER)
    parsed = scans.select(
        "asset_id",
        sort_key.alias("place"),
        has_ocr_text.alias("readable"),
        expand_struct(
            let(
                parse_extraction_reply(F.when(has_ocr_text, F.col("model_response"))),
                lambda reply: record(
                    reply=reply,
                    rules=F.when(
                        reply["status"] != "ok",
                        _extract_validated_event(F.col("ocr_text")),
                    ),
                ),
            )
        ),
    )
    succeeded = F.col("reply.status") == "ok"
    attempts = parsed.groupBy("asset_id").agg(
        F.count("*").cast("int").alias("n_scans"),
        F.max_by(succeeded, "place").alias("last_succeeded"),
        F.max_by("reply", F.when(succeeded, F.col("place"))).alias("reply"),
        F.max_by("rules", F.when(F.col("readable"), F.col("place"))).alias("rules"),
    )
    outcome = (
        F.when(succeeded, "earlier_reply")
        .when(F.col("rules.status") == "ok", "rules")
        .otherwise("failed")
    )
    event = F.coalesce("reply", "rules")
    return attempts.filter(~F.col("last_succeeded")).select(
        "asset_id",
        "n_scans",
        outcome.alias("outcome"),
        F.coalesce(event["status"], F.lit("no_text")).alias("status"),
        *(event[name].alias(name) for name in EVENT_FIELDS),
    )
