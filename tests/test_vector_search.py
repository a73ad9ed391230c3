"""Tests that compare vector search with a brute-force NumPy baseline."""

from collections import Counter
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.support import (
    assert_tables_equal,
    at,
    get_physical_plan,
    run_sql,
    stopped_while_writing,
    values,
    vector,
)
from vetlake.functions.text import normalise_labels
from vetlake.operators import bundles, near_copies, photos
from vetlake.operators.cells import select_probe_cells
from vetlake.operators.components import assign_connected_groups
from vetlake.operators.lists import assign_ivf_lists, select_probe_lists
from vetlake.operators.near_copies import build_similarity_edges
from vetlake.operators.phrases import search_by_phrase
from vetlake.operators.similarity import (
    knn_search,
    knn_search_in_lists,
    knn_search_in_scope,
)
from vetlake.operators.tiles import map_tiles, build_tiles, with_scope_sizes
from vetlake.plans.vector_index import VectorIndex
from vetlake.queries import vectors, vectors_sql
from vetlake.sources.folder import SourceFolder


def generate_clustered_vectors(seed, n, spread=0.6):
    """Generate vectors of varying magnitude, clustered around twelve fixed directions."""
    rng = np.random.default_rng(seed)
    centroids = np.random.default_rng(0).normal(size=(12, 64))
    points = centroids[rng.integers(12, size=n)] + rng.normal(size=(n, 64)) * spread
    return (points * rng.uniform(0.1, 10, size=(n, 1))).astype(np.float32)


def unit(matrix):
    matrix = matrix.astype(float)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def name(number):
    return f"{number:05}"


def make_vector_df(spark, id_col, matrix, **columns):
    embeddings = pa.array(matrix.tolist(), pa.list_(pa.float32()))
    rows = pa.table(
        {
            id_col: list(map(name, range(len(matrix)))),
            **columns,
            "embedding": embeddings,
        }
    )
    return spark.createDataFrame(rows[::-1])


def make_updates_df(spark, matrix, corpora=None, number=0):
    vectors_df = make_vector_df(
        spark, "embedding_id", matrix, corpus=corpora or ["event"] * len(matrix)
    )
    return vectors_df.withColumns(
        {
            "update_id": F.lit(number).cast("bigint"),
            "updated_at": F.lit(at(days=number)),
        }
    )


def brute_force_top_k(queries, candidates, predicate=lambda query, candidate: True):
    """Yield ``(query, rank, candidate, score)`` for the top five candidates of each query."""
    for query, scores in enumerate(unit(queries) @ unit(candidates).T):
        ranked = sorted(
            (-round(score, 6), candidate)
            for candidate, score in enumerate(scores)
            if predicate(query, candidate)
        )
        for rank, (_, candidate) in enumerate(ranked[:5], 1):
            yield name(query), rank, name(candidate), pytest.approx(
                scores[candidate], abs=1e-12
            )


def hits(df):
    return values(df, "query_id", "rank", "embedding_id", "score")


@pytest.mark.parametrize("broadcast_rows", [0, 1000])
@pytest.mark.parametrize("n_candidates", [1, 150])
def test_broadcast_and_tiled_search_are_exact_and_break_ties_by_id(
    spark, broadcast_rows, n_candidates
):
    queries = generate_clustered_vectors(1, 60)
    distinct = generate_clustered_vectors(2, n_candidates)
    candidates = np.vstack([distinct, distinct * 2])
    input_dfs = make_vector_df(spark, "query_id", queries), make_vector_df(
        spark, "embedding_id", candidates
    )
    result_df = knn_search(
        *input_dfs, k=5, broadcast_rows=broadcast_rows, block_rows=25
    )
    assert hits(result_df) == list(brute_force_top_k(queries, candidates))
    assert ("Exchange" in get_physical_plan(result_df)) == (broadcast_rows == 0)


def test_search_respects_scope_and_splits_skewed_scope_across_tiles(spark):
    queries = generate_clustered_vectors(1, 90)
    candidates = generate_clustered_vectors(2, 400)
    query_pets = [["hot", "hot", f"pet{i}"][i % 3] for i in range(90)]
    candidate_pets = [["hot", f"pet{i % 50}"][i % 2] for i in range(400)]
    input_dfs = make_vector_df(
        spark, "query_id", queries, pet=query_pets
    ), make_vector_df(spark, "embedding_id", candidates, pet=candidate_pets)
    sized_dfs = with_scope_sizes(*input_dfs, ["pet"])
    expected = brute_force_top_k(
        queries,
        candidates,
        lambda query, candidate: query_pets[query] == candidate_pets[candidate],
    )
    assert hits(knn_search_in_scope(*sized_dfs, 5, ["pet"], block_rows=20)) == list(
        expected
    )

    max_sizes_df = build_tiles(*sized_dfs, ["pet"], block_rows=20).agg(
        F.max(F.size("queries")), F.max(F.size("candidates"))
    )
    assert max(max_sizes_df.first()) < 40


def test_photo_filters_apply_across_tiles(spark, odd_dir):
    source = SourceFolder(spark, odd_dir)
    searches_df = photos.prepare_photo_searches(source["search_requests"])
    result_df = photos.search_photos(
        searches_df, source["media_assets"], source["vector_updates"], block_rows=2
    )
    assert_tables_equal(
        result_df.toArrow(), run_sql(vectors_sql.MATCHING_PHOTOS, odd_dir)
    )


def compute_expected_components(adjacency):
    labels = np.arange(len(adjacency))
    while (
        (next_labels := np.where(adjacency, labels, len(labels)).min(axis=1)) != labels
    ).any():
        labels = next_labels
    sizes = Counter(labels)
    return [(name(node), name(root), sizes[root]) for node, root in enumerate(labels)]


@pytest.mark.parametrize("block_rows", [40, 10_000])
def test_near_duplicate_groups_match_all_pairs_baseline(spark, block_rows):
    rng = np.random.default_rng(3)
    random_walk = [unit(rng.normal(size=(1, 64)))]
    for _ in range(900):
        random_walk.append(unit(random_walk[-1] + rng.normal(size=(1, 64)) * 0.038))
    original = generate_clustered_vectors(4, 1)
    near_duplicates = (
        original
        + rng.normal(size=(450, 64))
        * rng.uniform(0, 0.3, size=(450, 1))
        * original.std()
    )
    matrix = np.vstack([*random_walk, near_duplicates]).astype(np.float32)
    pets = np.array(["other" if i % 97 == 0 else "hot" for i in range(len(matrix))])

    adjacency = ((unit(matrix) @ unit(matrix).T).round(6) >= 0.95) & (
        pets[:, None] == pets
    )

    items_df = make_vector_df(spark, "id", matrix, pet=pets)
    edges_df = build_similarity_edges(items_df, "id", ["pet"], 0.95, block_rows)
    groups = values(
        assign_connected_groups(items_df, "id", edges_df),
        "id",
        "group_id",
        "group_size",
    )
    assert groups == compute_expected_components(adjacency)
    assert edges_df.count() < adjacency.sum() / 10


def test_oversized_cells_are_split_again_without_losing_connectivity(
    spark, monkeypatch
):
    rng = np.random.default_rng(11)
    scenes = unit(rng.normal(size=(60, 64)))
    matrix = (
        np.repeat(scenes, 25, axis=0) + rng.normal(size=(1500, 64)) * 0.032
    ).astype(np.float32)
    # Place the scenes in eight well-separated regions so that few photos are near a top-level cell boundary.
    matrix[np.arange(1500), np.arange(1500) // 25 % 8] += 3
    threshold = 0.995
    items_df = make_vector_df(spark, "id", matrix, pet=["hot"] * 1500)

    monkeypatch.setattr(near_copies, "MAX_CELLS", 8)
    with patch.object(near_copies, "_pivots", wraps=near_copies._pivots) as pivots_spy:
        edges_df = build_similarity_edges(
            items_df, "id", ["pet"], threshold, block_rows=100
        )
    assert pivots_spy.call_count > 1
    expected = compute_expected_components(
        (unit(matrix) @ unit(matrix).T).round(6) >= threshold
    )
    assert 60 < len({group for _, group, _ in expected}) < 1000
    assert (
        values(
            assign_connected_groups(items_df, "id", edges_df),
            "id",
            "group_id",
            "group_size",
        )
        == expected
    )


def test_cells_converge_and_stay_balanced_with_many_near_duplicates(spark, warehouse):
    near_duplicates = (
        generate_clustered_vectors(5, 1)
        + np.random.default_rng(6).normal(size=(3000, 64)).astype(np.float32) / 1000
    )
    matrix = np.vstack([generate_clustered_vectors(7, 6000), near_duplicates])
    index = VectorIndex(warehouse)
    index.build(make_updates_df(spark, matrix), n_cells=64)

    _, cells, similarities = map(
        np.array, zip(*values(index.vectors(), "embedding_id", "cell", "similarity"))
    )
    used_cells, cell_indices, sizes = np.unique(
        cells, return_inverse=True, return_counts=True
    )
    cosines = (
        unit(matrix)
        @ unit(
            np.array([unit(matrix[cells == cell]).mean(axis=0) for cell in used_cells])
        ).T
    )
    assert similarities == pytest.approx(cosines[np.arange(len(matrix)), cell_indices])
    assert (cosines.max(axis=1) <= similarities + 0.001).mean() >= 0.95
    assert (
        32 <= len(used_cells)
        and used_cells.max() < 64
        and sizes.max() <= len(matrix) / 4
    )

    assert (
        values(index.vectors([int(used_cells[0])]), "cell")
        == [used_cells[0]] * sizes[0]
    )


def test_rebuilt_index_is_exact_when_every_cell_is_probed(spark, warehouse):
    queries = generate_clustered_vectors(8, 30)
    matrix = generate_clustered_vectors(9, 300)
    corpora = ["event", "photo"] * 150
    VectorIndex(warehouse).build(
        make_updates_df(spark, generate_clustered_vectors(10, 400))
    )
    VectorIndex(warehouse).build(
        make_updates_df(spark, matrix, corpora), list_vectors=4
    )
    queries_df = make_vector_df(spark, "query_id", queries, corpus=corpora[:30])
    result_df = VectorIndex(warehouse).search(
        queries_df, probed_cells=1000, probed_lists=1000
    )
    assert hits(result_df) == list(
        brute_force_top_k(
            queries,
            matrix,
            lambda query, candidate: corpora[query] == corpora[candidate],
        )
    )


def test_query_is_shuffled_once_per_cell_regardless_of_probed_lists(spark, warehouse):
    queries = generate_clustered_vectors(15, 30)
    matrix = generate_clustered_vectors(16, 400)
    index = VectorIndex(warehouse)
    index.build(make_updates_df(spark, matrix), n_cells=3, list_vectors=4)
    queries_df = make_vector_df(spark, "query_id", queries, corpus=["event"] * 30)
    with patch(
        "vetlake.plans.vector_index.with_scope_sizes", wraps=with_scope_sizes
    ) as scope_sizes_spy:
        result_df = index.search(queries_df, probed_cells=3, probed_lists=1000)
    assert hits(result_df) == list(brute_force_top_k(queries, matrix))
    assert sum(
        call.args[0].count() for call in scope_sizes_spy.call_args_list
    ) == 3 * len(queries)


def test_query_shuffle_stays_bounded_when_probing_many_cells(spark, warehouse):
    queries = generate_clustered_vectors(24, 20, spread=100)
    matrix = generate_clustered_vectors(25, 1500, spread=100)
    index = VectorIndex(warehouse)
    index.build(make_updates_df(spark, matrix), n_cells=100, list_vectors=3)
    queries_df = make_vector_df(spark, "query_id", queries, corpus=["event"] * 20)
    with (
        patch("pyspark.SparkContext.defaultParallelism", 4),
        patch(
            "vetlake.plans.vector_index.with_scope_sizes", wraps=with_scope_sizes
        ) as scope_sizes_spy,
    ):
        result_df = index.search(queries_df, probed_cells=100, probed_lists=1000)
    assert hits(result_df) == list(brute_force_top_k(queries, matrix))
    routed_queries = scope_sizes_spy.call_args.args[0].toArrow()
    assert len(routed_queries) <= 25 * len(queries)
    assert routed_queries["lists"].nbytes <= 250 * len(queries)


def count_rows_shuffled_by_tile(plan):
    """Count the rows written by the exchanges that partition by tile in an executed plan."""
    if plan.nodeName() == "AdaptiveSparkPlan":
        return count_rows_shuffled_by_tile(plan.executedPlan())
    if plan.nodeName().endswith("QueryStage"):
        return count_rows_shuffled_by_tile(plan.plan())
    if (
        plan.nodeName() == "Exchange"
        and "query_block" in plan.outputPartitioning().toString()
    ):
        return plan.metrics().apply("shuffleRecordsWritten").value()
    return sum(
        count_rows_shuffled_by_tile(plan.children().apply(i))
        for i in range(plan.children().size())
    )


def test_indexed_vector_is_shuffled_once_regardless_of_query_count(
    spark, warehouse, monkeypatch
):
    queries = generate_clustered_vectors(29, 300)
    matrix = generate_clustered_vectors(30, 200)
    index = VectorIndex(warehouse)
    index.build(make_updates_df(spark, matrix), n_cells=8, list_vectors=10)
    queries_df = make_vector_df(spark, "query_id", queries, corpus=["event"] * 300)
    monkeypatch.setattr(bundles, "LISTED_BLOCK_ROWS", 100)
    with patch(
        "vetlake.plans.vector_index.with_scope_sizes", wraps=with_scope_sizes
    ) as scope_sizes_spy:
        result_df = index.search(queries_df, probed_cells=8, probed_lists=1000)
    rows = sorted(
        (hit.query_id, hit.rank, hit.embedding_id, hit.score)
        for hit in result_df.collect()
    )
    assert rows == list(brute_force_top_k(queries, matrix))
    n_shuffled = count_rows_shuffled_by_tile(
        result_df._jdf.queryExecution().executedPlan()
    )
    assert n_shuffled - scope_sizes_spy.call_args.args[0].count() == len(matrix)


def test_map_tiles_bounds_query_batches_and_compares_each_pair_once(spark):
    queries_df = make_vector_df(
        spark,
        "query_id",
        generate_clustered_vectors(31, 300),
        pet=["hot"] * 299 + ["other"],
    )
    candidates_df = make_vector_df(
        spark,
        "embedding_id",
        generate_clustered_vectors(32, 50),
        pet=["hot"] * 48 + ["other"] * 2,
    )

    def report_batch_sizes(query_batch, candidate_batch):
        sizes = {
            "n_asking": [len(query_batch)] * len(query_batch),
            "n_offered": [len(candidate_batch)] * len(query_batch),
        }
        return pa.table({"query_id": query_batch["query_id"], **sizes})

    schema = "query_id string, n_asking long, n_offered long"
    conf_key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    original_batch_size = spark.conf.get(conf_key)
    spark.conf.set(conf_key, 7)
    try:
        batch_sizes = map_tiles(
            *with_scope_sizes(queries_df, candidates_df, ["pet"]),
            ["pet"],
            report_batch_sizes,
            schema,
            20,
            200,
        ).toArrow()
    finally:
        spark.conf.set(conf_key, original_batch_size)
    assert batch_sizes.to_pandas().groupby("query_id").n_offered.sum().tolist() == [
        48
    ] * 299 + [2]
    assert max(batch_sizes["n_asking"].to_pylist()) < 20 + 7


@pytest.mark.parametrize("bundle_vectors", [30, 1000])
def test_bundles_respect_size_limit_and_search_only_probed_lists(
    spark, monkeypatch, bundle_vectors
):
    queries = generate_clustered_vectors(26, 30)
    candidates = np.tile(generate_clustered_vectors(27, 400), (3, 1))
    query_corpora = ["event", "photo", "unknown"] * 10
    corpora = ["event"] * 700 + ["photo"] * 500
    cells = np.arange(1200, dtype=np.int32) % 50 * 2
    list_ids = np.arange(1200) % 11
    # Odd-numbered cells and lists numbered 11 or higher are empty.
    probed_lists = [
        {
            cell: list(range(cell % 3, 14, 2 + query % 3))
            for cell in range(query, 100, 3)
        }
        for query in range(30)
    ]
    probes = [
        [{"cell": cell, "lists": lists} for cell, lists in lists_by_cell.items()]
        for lists_by_cell in probed_lists
    ]
    queries_df = make_vector_df(
        spark, "query_id", queries, corpus=query_corpora, probes=probes
    )
    candidates_df = make_vector_df(
        spark, "embedding_id", candidates, corpus=corpora, cell=cells, list=list_ids
    )

    monkeypatch.setattr(bundles, "MAX_BUNDLE_VECTORS", bundle_vectors)
    cell_bundles = bundles.CellBundles(
        candidates_df, np.arange(0, 100, 2), unit(generate_clustered_vectors(28, 50))
    )
    routed_df = cell_bundles.route(queries_df).select(
        "query_id", "embedding", F.inline("visits")
    )
    bundled_df = cell_bundles.place(candidates_df)
    sizes = values(bundled_df.groupBy("bundle").count(), "count")
    assert sum(sizes) == len(candidates) and max(sizes) <= bundle_vectors

    def is_probed(query, candidate):
        return query_corpora[query] == corpora[candidate] and list_ids[
            candidate
        ] in probed_lists[query].get(cells[candidate], [])

    result_df = knn_search_in_lists(
        *with_scope_sizes(routed_df, bundled_df, ["bundle"]),
        5,
        ["bundle"],
        block_rows=40,
    )
    assert hits(result_df) == list(brute_force_top_k(queries, candidates, is_probed))


@pytest.mark.parametrize("broadcast_rows", [0, 1000])
def test_broadcast_and_tiled_probing_select_nearest_lists_in_probed_cells(
    spark, broadcast_rows
):
    queries = generate_clustered_vectors(17, 30)
    list_centroids = np.repeat(generate_clustered_vectors(18, 30), 4, axis=0)
    cell_centroids = unit(generate_clustered_vectors(19, 4))
    query_corpora = ["event", "photo", None] * 10
    corpora = ["event", "photo"] * 60
    cells, list_ids = np.divmod(np.arange(120, dtype=np.int32), 36)
    lists_df = make_vector_df(
        spark, "id", list_centroids, corpus=corpora, cell=cells, list=list_ids
    ).drop("id")
    cell_probes_df = select_probe_cells(
        make_vector_df(spark, "query_id", queries, corpus=query_corpora),
        np.arange(4),
        cell_centroids,
        2,
    )
    probed_cells = np.argsort(-unit(queries) @ cell_centroids.T)[:, :2]

    list_probes_df = select_probe_lists(
        cell_probes_df, lists_df, 5, broadcast_rows
    ).select("query_id", F.inline("probes"))
    exact = brute_force_top_k(
        queries,
        list_centroids,
        lambda query, i: query_corpora[query] == corpora[i]
        and cells[i] in probed_cells[query],
    )
    expected = sorted(
        (query, *divmod(int(centroid), 36)) for query, _, centroid, _ in exact
    )
    assert (
        values(list_probes_df.select("query_id", "cell", F.explode("lists")))
        == expected
    )


def test_search_uses_only_probed_lists_when_cell_spans_multiple_tiles(spark):
    queries = generate_clustered_vectors(20, 40)
    candidates = np.tile(generate_clustered_vectors(21, 60), (3, 1))
    probed_lists = [list(range(i % 4, 9, 1 + i % 3)) for i in range(40)]
    queries_df = make_vector_df(
        spark, "query_id", queries, lists=probed_lists
    ).withColumn("cell", F.explode(F.lit(["a", "b", "c"])))
    candidates_df = make_vector_df(
        spark,
        "embedding_id",
        candidates,
        cell=["a"] * 178 + ["b"] * 2,
        list=np.arange(180) % 7,
    )
    result_df = knn_search_in_lists(
        *with_scope_sizes(queries_df, candidates_df, ["cell"]),
        5,
        ["cell"],
        block_rows=25,
    )
    assert hits(result_df) == list(
        brute_force_top_k(
            queries,
            candidates,
            lambda query, candidate: candidate % 7 in probed_lists[query],
        )
    )


def test_tuning_maintains_recall_for_unseen_queries_on_unclustered_vectors(
    spark, warehouse
):
    matrix, tuning_queries, queries = (
        generate_clustered_vectors(seed, n, spread=100)
        for seed, n in [(11, 2000), (12, 200), (13, 100)]
    )
    index = VectorIndex(warehouse)
    tuning_df = make_vector_df(
        spark, "query_id", tuning_queries, corpus=["event"] * 200
    )
    index.build(make_updates_df(spark, matrix), n_cells=4, list_vectors=20)
    index.tune(tuning_df)
    list_sizes = values(index.vectors().groupBy("cell", "list").count(), "count")
    assert len(list_sizes) >= 90 and max(list_sizes) <= 60
    actual = values(
        index.search(
            make_vector_df(spark, "query_id", queries, corpus=["event"] * 100)
        ),
        "query_id",
        "embedding_id",
    )
    exact = {
        (query, candidate)
        for query, _, candidate, _ in brute_force_top_k(queries, matrix)
    }
    assert len(exact.intersection(actual)) >= 0.9 * len(exact)


@pytest.mark.parametrize("broadcast_rows", [0, 1000])
def test_list_assignment_shuffles_only_when_centroids_exceed_broadcast_limit(
    spark, broadcast_rows
):
    matrix = generate_clustered_vectors(22, 60)
    centroids = generate_clustered_vectors(23, 12)
    new_vectors_df = make_vector_df(
        spark,
        "embedding_id",
        matrix,
        corpus=["event"] * 60,
        cell=np.arange(60, dtype=np.int32) % 3,
    )
    lists_df = make_vector_df(
        spark,
        "list",
        centroids,
        corpus=["event"] * 12,
        cell=np.arange(12, dtype=np.int32) % 3,
    )
    assigned_df = assign_ivf_lists(
        new_vectors_df,
        lists_df.withColumn("list", F.col("list").cast("bigint")),
        broadcast_rows,
    )
    exact = brute_force_top_k(
        matrix, centroids, lambda row, centroid: row % 3 == centroid % 3
    )
    assert values(assigned_df, "embedding_id", "list") == [
        (embedding_id, int(centroid))
        for embedding_id, rank, centroid, _ in exact
        if rank == 1
    ]
    assert ("Exchange" in get_physical_plan(assigned_df)) == (broadcast_rows == 0)


def test_upsert_recovers_from_interrupted_write_and_rewrites_only_affected_cells(
    spark, warehouse
):
    matrix = generate_clustered_vectors(14, 400)
    index = VectorIndex(warehouse)
    assert index.upsert(make_updates_df(spark, matrix))
    files = set(index.vectors().inputFiles())
    cell_by_id = dict(values(index.vectors(), "embedding_id", "cell"))
    # Update the first vector to a copy of another one in a new corpus, and the second to an invalid embedding.
    updates_df = make_updates_df(
        spark, np.vstack([matrix[7], 0 * matrix[7]]), ["photo"] * 2, number=1
    )

    with stopped_while_writing(f"index_vectors/{index.centres.read().first().build}"):
        index.upsert(updates_df)
    assert set(index.vectors().inputFiles()) == files
    assert (
        index.upsert(updates_df)
        and not index.upsert(updates_df)
        and not index.upsert(make_updates_df(spark, matrix))
    )

    assert all(
        f"/part={cell_by_id[name(0)]}/" in path
        for path in files.difference(index.vectors().inputFiles())
    )
    assert values(index.vectors(), "embedding_id") == sorted(cell_by_id)
    result_df = index.search(
        make_vector_df(spark, "query_id", matrix[[0, 7]], corpus=["event", "photo"])
    )
    assert values(
        result_df.where(F.col("embedding_id") == name(0)), "query_id", "update_id"
    ) == [(name(1), 1)]
    assert values(warehouse.quarantine("vector_updates").read(), "reason") == [
        "all_zero"
    ]


def test_indexed_search_has_high_recall_before_and_after_upsert(
    spark, sample_dir, warehouse
):
    results = (
        vectors.upsert_vector_index(spark, sample_dir, warehouse).toArrow().to_pandas()
    )
    initial_load_sql = "(SELECT * FROM vector_updates WHERE updated_at < TIMESTAMPTZ '2026-01-01 00:00:00+00')"
    scores_before, scores_after = (
        run_sql(
            vectors_sql.EXACT_CORPUS_SCORES.replace("vector_updates", updates),
            sample_dir,
        ).to_pandas()
        for updates in (initial_load_sql, "vector_updates")
    )
    assert_high_recall(results[results.stage == "before"], scores_before)
    assert_high_recall(results[results.stage == "after"], scores_after)

    files = VectorIndex(warehouse).vectors().inputFiles()
    assert_high_recall(
        vectors.indexed_topk(spark, sample_dir, warehouse).toArrow().to_pandas(),
        scores_after,
    )
    assert VectorIndex(warehouse).vectors().inputFiles() == files


def assert_high_recall(results, exact_scores):
    exact_top_k = exact_scores.sort_values("score").groupby("request_id").tail(5)
    joined = results.merge(
        exact_scores,
        on=["request_id", "embedding_id"],
        suffixes=("", "_true"),
        validate="1:1",
    )
    assert len(joined) == len(results) and np.allclose(joined.score, joined.score_true)

    is_top_k = (
        joined.score
        >= joined.request_id.map(exact_top_k.groupby("request_id").score.min()) - 1e-6
    )
    recall = is_top_k.groupby(joined.kind).sum() / exact_top_k.groupby("kind").size()
    assert len(recall) == 2 and (recall >= 0.9).all()


def test_recall_and_scanned_fraction_increase_to_one_with_more_probes(
    spark, sample_dir
):
    probes, n_queries, n_exact, recall, scanned = zip(
        *values(vectors.index_recall(spark, sample_dir))
    )
    exact = run_sql(vectors_sql.NEAREST_KNOWLEDGE, sample_dir)
    assert probes == (1, 2, 4, 8, 64)
    assert set(n_exact) == {exact.num_rows} and set(n_queries) == {
        len(exact["request_id"].unique())
    }
    assert list(recall) == sorted(recall) and list(scanned) == sorted(scanned)
    assert recall[3] >= 0.9 and scanned[3] <= 0.5 and recall[4] == scanned[4] == 1


def test_phrase_search_ranks_matching_scene_first_on_sample_data(spark, sample_dir):
    result_df = vectors.search_photos_by_phrase(spark, sample_dir)
    tags_df = (
        SourceFolder(spark, sample_dir)["media_assets"]
        .select("asset_id", "auto_tags")
        .distinct()
    )
    matches_scene = F.arrays_overlap(normalise_labels(F.col("auto_tags")), "scene")
    best_ranks_df = (
        result_df.join(tags_df, "asset_id")
        .where(matches_scene)
        .groupBy("request_id")
        .agg(F.min("rank").alias("rank"))
    )
    ranks = values(best_ranks_df, "rank")
    assert len(ranks) >= 30 and ranks.count(1) >= 0.75 * len(ranks)


def test_phrase_search_ranks_by_scene_and_filters_by_location_and_period(table):
    def make_photo(asset_id, tags, days_ago=330, location="Mill Pond", pet_id="rex"):
        metadata = {
            "auto_tags": tags,
            "location": location,
            "taken_at": at(days=-days_ago),
        }
        return {
            "asset_id": asset_id,
            "embedding_id": asset_id,
            "pet_id": pet_id,
            "asset_type": "photo",
            **metadata,
        }

    assets_df = table(
        "media_assets",
        make_photo("swim", [" Swimming"]),
        make_photo("untagged swim", None),
        make_photo("nap", ["sleeping", "swim"]),
        make_photo("recent swim", ["swimming"], days_ago=1),
        make_photo("swim elsewhere", ["swimming"], location="pond"),
        make_photo("stranger's swim", ["swimming"], pet_id="mia"),
    )
    embedding_overrides = {"nap": vector(0, 1), "untagged swim": vector(1, 0.2)}
    embedding_rows = (
        {"embedding_id": key, "embedding": embedding_overrides.get(key, vector(1))}
        for key in values(assets_df, "asset_id")
    )
    requests_df = table(
        "search_requests",
        {
            "kind": "photo",
            "pet_id": "rex",
            "query_text": "Rex swimming at Mill Pond, last summer",
            "tag": "ignored",
        },
        {
            "kind": "photo",
            "pet_id": "mia",
            "query_text": "anything at all",
            "embedding": vector(1),
        },
        {"kind": "photo", "pet_id": "mia", "query_text": ""},
    )
    result_df = search_by_phrase(
        requests_df, assets_df, table("vector_updates", *embedding_rows)
    )
    assert values(result_df, "request_id", "rank", "asset_id", "scene", "place") == [
        ("0", 1, "swim", ["swimming"], "mill pond"),
        ("0", 2, "untagged swim", ["swimming"], "mill pond"),
        ("0", 3, "nap", ["swimming"], "mill pond"),
        ("1", 1, "stranger's swim", [], None),
    ]
