"""Batch inference with a caller-supplied model, such as an OCR engine or a language model."""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

PredictFn = Callable[[list[Any]], list[Any]]


@dataclass(frozen=True)
class ModelSpec:
    """Configuration for loading and calling a model.

    ``load`` runs once per task, where it may open a client or read weights, and returns a function that maps a
    list of inputs to a list of predictions of the same length. A failed call is retried up to ``retries`` times,
    with exponential backoff that starts at ``retry_seconds`` and doubles on each retry.
    """

    version: str
    load: Callable[[], PredictFn]
    batch_size: int = 32
    retries: int = 2
    retry_seconds: float = 5.0


def apply_model(
    df: DataFrame,
    model: ModelSpec,
    input_col: Column,
    answer_type: str,
    keep: list[str],
) -> DataFrame:
    """Run ``model`` on ``input_col``, returning ``keep`` plus ``answer``, ``model_version``, ``latency_ms`` and ``error``.

    An input that still fails after retries gets a null answer and the error message, without failing the job or the
    rest of its batch. Spark may recompute a DataFrame, so write the result to storage before using it.
    """
    result_schema = StructType.fromDDL(
        f"answer {answer_type}, latency_ms bigint, error string"
    )
    arrow_schema = to_arrow_schema(result_schema)

    def predict_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        predict = None
        for batch in batches:
            predict = predict or model.load()
            chunks = (
                batch["_given"].slice(start, model.batch_size)
                for start in range(0, len(batch), model.batch_size)
            )
            results = pa.concat_batches(
                [
                    _predict_with_retries(
                        predict, chunk.to_pylist(), model, arrow_schema
                    )
                    for chunk in chunks
                ]
            )
            yield pa.record_batch(
                [*batch.select(keep).columns, *results.columns],
                names=[*keep, *result_schema.names],
            )

    output_schema = StructType([*df.select(keep).schema, *result_schema]).toNullable()
    predictions = df.select(*keep, input_col.alias("_given")).mapInArrow(
        predict_partition, output_schema
    )
    return predictions.withColumn("model_version", F.lit(model.version))


def _predict_with_retries(
    predict: PredictFn, inputs: list[Any], model: ModelSpec, schema: pa.Schema
) -> pa.RecordBatch:
    """Predict the whole batch with retries. If every attempt fails, fall back to a single call per input."""
    for attempt in range(model.retries + 1):
        if attempt:
            time.sleep(model.retry_seconds * 2 ** (attempt - 1))
        results = _predict_batch(predict, inputs, schema)
        if results["error"].null_count == len(inputs):
            return results
    return (
        results
        if len(inputs) == 1
        else pa.concat_batches(
            [_predict_batch(predict, [item], schema) for item in inputs]
        )
    )


def _predict_batch(
    predict: PredictFn, inputs: list[Any], schema: pa.Schema
) -> pa.RecordBatch:
    start_time = time.monotonic()
    try:
        predictions = predict(inputs)
        latency_ms = int((time.monotonic() - start_time) * 1000)
        results = [
            {"answer": prediction, "latency_ms": latency_ms}
            for _, prediction in zip(inputs, predictions, strict=True)
        ]
        return pa.RecordBatch.from_pylist(results, schema)
    except Exception as error:
        return pa.RecordBatch.from_pylist(
            [{"error": f"{type(error).__name__}: {error}"}] * len(inputs), schema
        )
