"""Derive weight, feeding and symptom metrics from daily logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vetlake.functions.ids import stable_id
from vetlake.functions.measures import finite_or_null, food_grams, weight_kg
from vetlake.functions.text import translate
from vetlake.functions.times import utc_date
from vetlake.operators.groups import (
    SLICE_ROWS,
    max_row_per_key,
    get_latest_versions,
    add_row_numbers,
)

WEIGHT_LOG_ORDER = ("log_date", "created_at", "log_id")
BASELINE_DAYS = 30
EPISODE_GAP_DAYS = 3

# Word-prefix patterns that determine the log type of a transcript sentence. The first match wins.
LOG_TYPE_PATTERNS = {
    "weight": "weigh",
    "symptom": "vomit|cough|sneez|limp|itch|scratch|diarrh|retch|fever|lump|no appetite",
    "feeding": r"ate\b|fed\b|eat|meal|food",
    "behaviour": "play|slept|sleep|bark|hid|calm|restless|noisy",
}
UNIT_ALIASES = {
    "kilogram": "kg",
    "kilo": "kg",
    "kg": "kg",
    "gram": "g",
    "g": "g",
    "pound": "lb",
    "lb": "lb",
    "cup": "cups",
}


def extract_weight_measurements(logs: DataFrame) -> DataFrame:
    """Return weight logs with a positive value in a known unit, converted to ``weight_kg``. Duplicates are kept."""
    kilograms = weight_kg(F.col("value_numeric"), F.col("unit"))
    weights = logs.filter(F.col("log_type") == "weight").select(
        "pet_id", *WEIGHT_LOG_ORDER, kilograms.alias("weight_kg")
    )
    return weights.filter(F.col("weight_kg").isNotNull())


def with_latest_weight(pets: DataFrame, logs: DataFrame) -> DataFrame:
    """Return each pet's latest registry row, with its latest logged weight as ``weight_kg`` and the date as ``weighed_on``.

    A pet with no weight measurements keeps its registry weight.
    """
    latest_weights = max_row_per_key(
        extract_weight_measurements(logs), ["pet_id"], WEIGHT_LOG_ORDER
    ).select(
        "pet_id",
        F.col("weight_kg").alias("logged_kg"),
        F.col("log_date").alias("weighed_on"),
    )
    joined = get_latest_versions(pets, "pet_id").join(latest_weights, "pet_id", "left")
    return joined.withColumn("weight_kg", F.coalesce("logged_kg", "weight_kg")).drop(
        "logged_kg"
    )


def weight_trend(logs: DataFrame, slice_rows: int = SLICE_ROWS) -> DataFrame:
    """Compare each pet's daily median weight with the rolling mean of those medians over the preceding 30 days.

    The median is computed by rank rather than by collecting a day's values, so it stays exact even when a
    device sends a very large number of readings in one day.
    """
    day_keys = ["pet_id", "log_date"]
    weight_logs = logs.filter(F.col("log_type") == "weight")
    ranked = add_row_numbers(
        extract_weight_measurements(logs).drop("created_at").distinct(),
        day_keys,
        ["weight_kg", "log_id"],
        slice_rows,
        weight_logs,
    )
    is_median_row = F.abs(2 * F.col("position") - F.col("group_size") - 1) <= 1
    daily_medians = (
        ranked.filter(is_median_row)
        .groupBy(*day_keys)
        .agg(
            F.max("group_size").alias("n_weighings"),
            F.avg("weight_kg").alias("weight_kg"),
        )
    )
    baseline_window = (
        Window.partitionBy("pet_id")
        .orderBy(F.unix_date("log_date"))
        .rangeBetween(-BASELINE_DAYS, -1)
    )
    with_baseline = daily_medians.withColumn(
        "baseline_kg", F.avg("weight_kg").over(baseline_window)
    )
    return with_baseline.withColumn("ratio", F.try_divide("weight_kg", "baseline_kg"))


def extract_log_facts(logs: DataFrame) -> DataFrame:
    """Project logs to the columns that the daily summary needs, and deduplicate them."""
    grams = F.when(
        F.col("log_type") == "feeding",
        food_grams(F.col("value_numeric"), F.col("unit")),
    )
    is_late = utc_date(F.col("created_at")) > F.col("log_date")
    facts = logs.withColumns({"food_grams": grams, "is_late": is_late})
    return facts.select(
        "log_id", "pet_id", "log_date", "log_type", "food_grams", "is_late"
    ).distinct()


def daily_summary(facts: DataFrame) -> DataFrame:
    """Aggregate ``extract_log_facts`` output per pet and day: logs, feedings, symptoms, grams of food and late entries."""
    return facts.groupBy("pet_id", "log_date").agg(
        F.count("*").alias("n_logs"),
        F.count_if(F.col("log_type") == "feeding").alias("n_feedings"),
        F.count_if(F.col("log_type") == "symptom").alias("n_symptoms"),
        F.sum("food_grams").alias("food_grams"),
        F.count_if("is_late").alias("n_late"),
    )


def symptom_logs(logs: DataFrame) -> DataFrame:
    """Return symptom logs with their ``severity``, which is null unless it is a finite number. Duplicates are kept."""
    severity = finite_or_null(F.col("value_numeric"))
    return logs.filter(F.col("log_type") == "symptom").select(
        "log_id", "pet_id", "log_date", severity.alias("severity")
    )


def symptom_days(symptoms: DataFrame) -> DataFrame:
    """Aggregate deduplicated ``symptom_logs`` to one row per pet and day."""
    return symptoms.groupBy("pet_id", "log_date").agg(
        F.count("*").alias("n_logs"), F.max("severity").alias("max_severity")
    )


def symptom_episodes(
    daily_symptoms: DataFrame, gap_days: int = EPISODE_GAP_DAYS
) -> DataFrame:
    """Sessionise each pet's ``symptom_days`` into episodes, starting a new one after a gap of more than ``gap_days``."""
    window = Window.partitionBy("pet_id").orderBy("log_date")
    with_gap_flag = daily_symptoms.withColumn(
        "after_gap", F.datediff("log_date", F.lag("log_date").over(window)) > gap_days
    )
    return (
        with_gap_flag.withColumn("episode", F.count_if("after_gap").over(window))
        .groupBy("pet_id", "episode")
        .agg(
            F.min("log_date").alias("start_date"),
            F.max("log_date").alias("end_date"),
            F.sum("n_logs").alias("n_logs"),
            F.max("max_severity").alias("max_severity"),
        )
        .drop("episode")
    )


def parse_transcript_logs(memos: DataFrame) -> DataFrame:
    """Parse each voice memo's ``transcript`` into one ``daily_logs`` row per sentence.

    Keywords determine the log type, and the first quantity provides the value and unit. A sentence containing
    "yesterday" is dated one day before the upload.
    """
    sentences = F.filter(
        F.split("transcript", r"(?<=[.!?])\s+"), lambda sentence: F.trim(sentence) != ""
    )
    exploded = memos.select(
        "asset_id",
        "pet_id",
        "uploaded_at",
        F.posexplode(sentences).alias("index", "value_text"),
    )
    lower_text = F.lower("value_text")
    quantity_pattern = rf"(\d+(?:\.\d+)?) ?({'|'.join(UNIT_ALIASES)})s?\b"
    log_type = F.coalesce(
        *(
            F.when(lower_text.rlike(rf"\b(?:{pattern})"), type_name)
            for type_name, pattern in LOG_TYPE_PATTERNS.items()
        ),
        F.lit("note"),
    )
    return exploded.select(
        stable_id("log", F.concat_ws("/", "asset_id", "index")).alias("log_id"),
        "pet_id",
        F.date_sub(
            utc_date(F.col("uploaded_at")), lower_text.contains("yesterday").cast("int")
        ).alias("log_date"),
        log_type.alias("log_type"),
        F.regexp_extract(lower_text, quantity_pattern, 1)
        .try_cast("double")
        .alias("value_numeric"),
        "value_text",
        translate(
            F.regexp_extract(lower_text, quantity_pattern, 2), UNIT_ALIASES
        ).alias("unit"),
        F.lit("voice").alias("source"),
        F.col("uploaded_at").alias("created_at"),
    )
