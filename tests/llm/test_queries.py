"""Test the queries and corpus pipeline against sample data, empty tables and edge-case rows."""

import random
import zlib
from collections import Counter
from functools import partial

import duckdb
import numpy as np
import pandas as pd
import pytest

import corpus_pipeline
from donorkeep.llm import plain_sql, queries
from donorkeep.parallel import run_concurrently
from donorkeep.sources.storage import materialize
from tests.llm.corpus import (
    SCHEMAS,
    generate_text,
    with_conflicting_columns,
    with_edge_case_rows,
    write_tables,
)
from tests.support import (
    assert_same_rows,
    get_data_folder,
    losing_shuffle_output,
    compute_pairwise_auc,
    to_pandas,
)

ALL_QUERIES = (
    corpus_pipeline.run,
    queries.language_model_scores,
    queries.embedding_neighbours,
    queries.secret_findings,
    queries.shuffled_shards,
    queries.piece_round_trip,
    queries.embedding_duplicates,
    queries.personal_data_findings,
    queries.similar_documents,
    queries.toxicity_scores,
    queries.packed_pieces,
    queries.bpe_round_trip,
)


def _run_all_queries(spark, data_dir: str) -> dict:
    def run_query(query):
        return query(spark, data_dir).toArrow()

    return dict(
        zip(
            ALL_QUERIES,
            run_concurrently(
                spark, [partial(run_query, query) for query in ALL_QUERIES]
            ),
        )
    )


@pytest.fixture(scope="module")
def results(spark):
    return _run_all_queries(spark, get_data_folder("sf0.01"))


def _table(name: str) -> pd.DataFrame:
    return pd.read_parquet(f"{get_data_folder('sf0.01')}/{name}.parquet")


def _run_duckdb_query(data_dir: str, statement: str):
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return connection.sql(statement).to_arrow_table()


def _assign_folds(ids: pd.Series, num_folds: int) -> pd.Series:
    return ids.map(lambda doc_id: zlib.crc32(str(doc_id).encode()) % num_folds)


def test_empty_tables_return_empty_results_with_same_columns(spark, tmp_path, results):
    for query, result in _run_all_queries(spark, write_tables(tmp_path)).items():
        assert (
            result.num_rows == 0 and result.column_names == results[query].column_names
        )


def test_results_are_unchanged_after_shuffle_output_loss(spark, results):
    with losing_shuffle_output(spark):
        recomputed_results = _run_all_queries(spark, get_data_folder("sf0.01"))
    for query, result in recomputed_results.items():
        assert_same_rows(result, results[query])


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.similar_documents, plain_sql.SIMILAR_DOCUMENTS_SQL),
        (queries.embedding_duplicates, plain_sql.EMBEDDING_DUPLICATES_SQL),
    ],
    ids=["documents", "embeddings"],
)
def test_query_matches_reference_sql(results, query, statement):
    assert_same_rows(
        results[query], _run_duckdb_query(get_data_folder("sf0.01"), statement)
    )


def test_links_near_duplicate_embeddings_despite_shuffle_output_loss(spark, tmp_path):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(40, 32))[rng.integers(40, size=300)] + rng.normal(
        0, 0.14, (300, 32)
    )
    data_dir = write_tables(
        tmp_path,
        embeddings=[(i, vector.tolist(), i % 2) for i, vector in enumerate(vectors)],
    )
    with losing_shuffle_output(spark) as failure_observed:
        while not failure_observed():
            actual = queries.embedding_duplicates(spark, data_dir).toArrow()
    assert_same_rows(
        actual, _run_duckdb_query(data_dir, plain_sql.EMBEDDING_DUPLICATES_SQL)
    )
    assert sum(actual["n_links"].to_pylist()) > 300


def test_language_model_outperforms_unigram_baseline_on_held_out_documents(results):
    scores_df = results[queries.language_model_scores].to_pandas()
    assert scores_df.held_out.equals(_assign_folds(scores_df.doc_id, 10) == 0)
    held_out_df = scores_df[scores_df.held_out]
    train_df = scores_df[~scores_df.held_out]
    assert (
        set(scores_df.train_tokens)
        == {train_df.n_tokens.sum()}
        == {train_df.n_known.sum()}
    )
    assert (held_out_df.score > held_out_df.base_score).mean() > 0.9


def test_held_out_toxic_documents_rank_above_non_toxic(results):
    scores_df = results[queries.toxicity_scores].to_pandas()
    assert scores_df.held_out.equals(_assign_folds(scores_df.doc_id, 4) == 2)
    eval_df = scores_df[scores_df.held_out].merge(_table("labels"))
    assert compute_pairwise_auc(eval_df.toxic, eval_df.score) > 0.8
    assert (eval_df.predicted == eval_df.toxic).mean() > 0.9


def test_neighbour_search_meets_recall_threshold(results):
    embeddings_df = _table("embeddings").set_index("vec_id")
    neighbours_df = results[queries.embedding_neighbours].to_pandas()
    matrix = pd.DataFrame(
        np.stack(embeddings_df.embedding).astype(float), embeddings_df.index
    )
    query_ids = matrix.index[matrix.index % 20 == 0]
    expected = {
        (query_id, vec_id)
        for query_id in query_ids
        for vec_id in (matrix @ matrix.loc[query_id]).drop(query_id).nlargest(20).index
    }
    assert len(neighbours_df) == len(expected) and len(
        expected & set(zip(neighbours_df.query_id, neighbours_df.vec_id))
    ) >= 0.95 * len(expected)


def test_sharding_and_tokenization_round_trip_all_texts(results):
    texts = {row.doc_id: row.text.encode() for row in _table("documents").itertuples()}
    shards_df = results[queries.shuffled_shards].to_pandas()
    expected = [
        (doc_id, len(text) + 1, zlib.crc32(text)) for doc_id, text in texts.items()
    ]
    assert sorted(
        zip(shards_df.doc_id, shards_df["size"], shards_df.text_crc32)
    ) == sorted(expected)
    assert results[queries.piece_round_trip]["round_trip"].to_pylist() == [True] * len(
        texts
    )


@pytest.mark.parametrize("query", [queries.packed_pieces, corpus_pipeline.run])
def test_sequence_packing_is_contiguous_and_near_optimal(results, query):
    pieces_df = results[query].to_pandas().sort_values(["sequence_id", "offset"])
    end_offsets = pieces_df.groupby("sequence_id").length.cumsum()
    assert (
        end_offsets == pieces_df.offset + pieces_df.length
    ).all() and end_offsets.max() == 4096
    assert pieces_df.sequence_id.nunique() <= pieces_df.length.sum() // 4096 + 2


def test_each_pipeline_stage_transforms_input_with_edge_case_rows(spark, tmp_path):
    # The toxic word and email address are synthetic test data.
    rng = random.Random(1)
    texts = [
        generate_text(rng, 60) + " grok" * 3 * (doc_id % 10 == 5)
        for doc_id in range(200)
    ]
    rows = with_edge_case_rows(
        [*texts, texts[7] + " again", "write to ann@mail.example"]
    )
    data_dir = write_tables(
        tmp_path,
        documents=[(*row, None, None, -1) for row in rows],
        labels=[(doc_id, None, int(doc_id % 10 == 5)) for doc_id in range(200)] * 2
        + [(None, 1, 1), (3, 1, None)],
    )
    docs_df = original_df = with_conflicting_columns(
        queries.read_table(spark, data_dir, "documents")
    )
    dropped_ids = []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        previous_df, docs_df = docs_df, materialize(
            stage(spark, docs_df, data_dir), name
        )
        assert docs_df.dtypes == original_df.dtypes
        dropped_ids.append(
            sorted(
                row[0]
                for row in previous_df.select("doc_id")
                .exceptAll(docs_df.select("doc_id"))
                .collect()
            )
        )
    assert dropped_ids == [list(range(5, 200, 10)), [0, 200], []]
    assert [
        (row.text, row.n_chars) for row in docs_df.where("n_chars != -1").collect()
    ] == [("write to [EMAIL]", 16)]
    pieces_df = corpus_pipeline.STAGES[-1][1](spark, docs_df, data_dir).where(
        "piece = 0"
    )
    assert Counter(to_pandas(pieces_df).doc_id.fillna(-1)) == Counter(
        to_pandas(docs_df).doc_id.fillna(-1)
    )
