"""Run inference with a caller-supplied model, caching results to avoid paying for repeated calls."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vetlake.operators.models import ModelSpec, apply_model
from vetlake.schemas import TableSpec
from vetlake.sources.scratch import materialise
from vetlake.sources.warehouse import Warehouse, to_quarantine_records

_INPUT_KEY_COLUMNS = ["item_id", "input_sha256"]


def run_cached_inference(
    df: DataFrame,
    model: ModelSpec,
    input_col: str,
    output_type: str,
    warehouse: Warehouse,
    task_name: str,
) -> DataFrame:
    """Return ``df`` with ``input_col`` replaced by ``answer``, ``model_version``, ``latency_ms`` and ``error``.

    The first column of ``df`` is the row ID. Results are written directly to the cache table
    ``model_calls/<task_name>``, so an input that this model version has processed successfully is not sent again, even
    if the calling job later failed. Failed inputs stay in the ``task_name`` quarantine until a later run succeeds.
    """
    ddl = f"""item_id string NOT NULL, input_sha256 string NOT NULL, model_version string NOT NULL,
        answer {output_type}, latency_ms bigint, error string"""
    cache_table = warehouse[
        TableSpec(
            f"model_calls/{task_name}", ddl, key=(*_INPUT_KEY_COLUMNS, "model_version")
        )
    ]
    inputs = df.withColumns(
        {
            "item_id": F.col(df.columns[0]).cast("string"),
            "input_sha256": F.sha2(input_col, 256),
        }
    )
    items = materialise(inputs.drop(input_col))
    start_version = cache_table.pointer().number

    successful_calls = cache_table.read().filter(
        F.isnull("error") & (F.col("model_version") == model.version)
    )
    cache_hits = materialise(
        successful_calls.join(items, _INPUT_KEY_COLUMNS, "left_semi")
    )
    cache_table.append(
        apply_model(
            inputs.join(cache_hits, _INPUT_KEY_COLUMNS, "left_anti"),
            model,
            F.col(input_col),
            output_type,
            keep=_INPUT_KEY_COLUMNS,
        )
    )

    results = cache_table.read(written_after=start_version).unionByName(cache_hits)
    quarantine_records = to_quarantine_records(
        results.dropna(subset="error"), "item_id", F.lit("model_error"), "error"
    )
    warehouse.quarantine(task_name).update(
        quarantine_records, instead_of=items.select("item_id")
    )
    return items.join(results, _INPUT_KEY_COLUMNS).drop(*_INPUT_KEY_COLUMNS)
