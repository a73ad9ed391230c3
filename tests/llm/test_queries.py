"""Test the built-in queries on sample and empty tables, and the corpus pipeline on injected bad records."""

from concurrent.futures import ThreadPoolExecutor
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.llm.samples import (
    CONFLICTING_COLUMNS,
    generate_low_quality_text,
    generate_words,
    edge_case_rows,
    generate_prose,
)
from tests.support import assert_tables_equal, run_sql, values
from vetlake.llm import queries, queries_sql

INTEGER, TEXT = pa.int64(), pa.string()
EXTRA_COLUMNS = dict.fromkeys(CONFLICTING_COLUMNS, TEXT)
SCHEMAS = {
    "documents": {
        "doc_id": INTEGER,
        "text": TEXT,
        "lang": TEXT,
        "n_chars": INTEGER,
        **EXTRA_COLUMNS,
    },
    "labels": {"doc_id": INTEGER, "quality": pa.int32()},
    "benchmark": {"item_id": INTEGER, "text": TEXT},
    "pages": {"page_id": INTEGER, "url": TEXT, "html": TEXT},
}
REFERENCE_SQL = {
    queries.decontamination: queries_sql.BENCHMARK_HITS,
    queries.warc_revisits: queries_sql.REVISITED_PAGES,
    queries.substring_dedup: queries_sql.REMOVED_PASSAGES,
    queries.jaccard_join: queries_sql.NEAR_DUPLICATE_GROUPS,
}
OTHER_QUERIES = [
    queries.language_id,
    queries.packing,
    queries.quality_rules,
    queries.license_scan,
    queries.line_dedup,
    queries.quality_classifier,
]


def write_tables(data_dir, **tables):
    for name, schema in SCHEMAS.items():
        rows = [dict(zip(schema, row)) for row in tables.get(name, [])]
        pq.write_table(
            pa.Table.from_pylist(rows, pa.schema(schema)), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


@pytest.mark.parametrize("query", REFERENCE_SQL, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(spark, sample_dir, query):
    data_dir = str(Path(sample_dir).with_name("sf0.001"))
    assert_tables_equal(
        query(spark, data_dir).toArrow(), run_sql(REFERENCE_SQL[query], data_dir)
    )


def test_language_and_quality_classifiers_are_accurate_on_held_out_documents(
    spark, sample_dir
):
    docs, labels = (
        queries.read_table(spark, sample_dir, name) for name in ("documents", "labels")
    )
    language_df = (
        queries.language_id(spark, sample_dir).filter("held_out").join(docs, "doc_id")
    )
    assert language_df.selectExpr("avg(int(lang = lang_pred))").first()[0] >= 0.98

    quality_df = (
        queries.quality_classifier(spark, sample_dir)
        .filter("held_out")
        .join(labels, "doc_id")
    )
    (_, false_positive_rate), (_, true_positive_rate) = values(
        quality_df.groupBy("quality").avg("predicted")
    )
    assert false_positive_rate <= 0.1 and true_positive_rate >= 0.98


def test_empty_tables_produce_empty_results(spark, tmp_path, tokenizer_dir):
    data_dir = write_tables(tmp_path)
    all_queries = [corpus_pipeline.run, *REFERENCE_SQL, *OTHER_QUERIES]
    with ThreadPoolExecutor(4) as pool:
        assert list(
            pool.map(lambda query: query(spark, data_dir).count(), all_queries)
        ) == [0] * len(all_queries)


def test_each_stage_handles_edge_case_rows_in_isolation(spark, tmp_path, tokenizer_dir):
    data_dir = write_tables(
        tmp_path,
        documents=edge_case_rows(),
        labels=[(None, None)],
        benchmark=[(None, "word"), (1, None)],
    )
    docs = queries.read_table(spark, data_dir, "documents")
    with ThreadPoolExecutor(5) as pool:
        *filtered, packed = pool.map(
            lambda stage: stage[1](spark, docs, data_dir).toArrow(),
            corpus_pipeline.STAGES,
        )
    assert all(output.column_names == docs.columns for output in filtered)
    # Four texts contain no words, seven are near-duplicates of an earlier text, and two match the benchmark text.
    assert [len(edge_case_rows()) - len(output) for output in filtered] == [4, 4, 7, 2]
    assert packed["start"].to_pylist().count(0) == len(edge_case_rows())


def test_each_pipeline_stage_removes_its_injected_bad_rows(
    spark, tmp_path, tokenizer_dir, monkeypatch
):
    rng, footer = Random(1), "\nFollow us for more."
    clean_texts = [generate_prose(rng, rng.randrange(100, 300)) for _ in range(150)]
    question = " ".join(generate_words(rng, 15))
    rows = [
        (doc_id, text + footer * (doc_id % 10 == 0))
        for doc_id, text in enumerate(clean_texts)
    ]
    bad_rows_by_stage = {
        "quality_classifier": [
            *((200 + i, generate_low_quality_text(rng)) for i in range(30)),
            (230, None),
            (231, ""),
        ],
        "line_dedup": [
            (300 + i, clean_texts[1].replace(" ", "  ", i + 1)) for i in range(6)
        ],
        "jaccard_join": [
            (400, clean_texts[2]),
            (401, f"{clean_texts[3]} And so on."),
            (401, clean_texts[3]),
        ],
        "decontamination": [(500, f"{generate_prose(rng, 200)} {question}.")],
    }
    data_dir = write_tables(
        tmp_path,
        documents=[
            *rows,
            (None, generate_prose(rng, 200)),
            *(row for bad_rows in bad_rows_by_stage.values() for row in bad_rows),
        ],
        labels=[(None, 1), (200, None), *((doc_id, 1) for doc_id in range(0, 150, 2))],
        benchmark=[(1, question)],
    )

    stage_inputs = []

    def capture_input(stage):
        return lambda spark, docs, sf_dir: stage_inputs.append(docs.toArrow()) or stage(
            spark, docs, sf_dir
        )

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [(name, capture_input(stage)) for name, stage in corpus_pipeline.STAGES],
    )
    assert set(values(corpus_pipeline.run(spark, data_dir), "doc_id")) == {
        None,
        *range(150),
    }

    ids = [set(docs["doc_id"].to_pylist()) for docs in stage_inputs]
    assert [before - after for before, after in zip(ids, ids[1:])] == [
        set(dict(bad_rows)) for bad_rows in bad_rows_by_stage.values()
    ]
    assert all(docs.schema == stage_inputs[0].schema for docs in stage_inputs)
    packing_input = stage_inputs[-1].to_pylist()
    assert [row["doc_id"] for row in packing_input if footer in row["text"]] == [0]
    assert all(row["n_chars"] == len(row["text"]) for row in packing_input)
