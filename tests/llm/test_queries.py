"""Test the corpus queries and pipeline on the sample tables."""

import html
import re
import zlib

import numpy as np
import pandas as pd
import pytest

import corpus_pipeline
from panelrisk.llm import queries, queries_sql
from panelrisk.llm.manifest import compute_root_from_proof
from panelrisk.operators.frames import stored
from tests.llm.corpora import documents, replace_words, prose, with_conflicting_columns
from tests.support import assert_same_rows, auroc, data_dir, run_sql, write_rows


@pytest.fixture(scope="module")
def folder() -> str:
    return data_dir("sf0.01")


def read_pandas_table(folder: str, name: str) -> pd.DataFrame:
    return pd.read_parquet(f"{folder}/{name}.parquet")


def checksums(ids: pd.Series) -> pd.Series:
    return ids.map(lambda doc_id: zlib.crc32(str(doc_id).encode()))


def test_contamination_report_matches_reference_sql(spark, folder):
    expected = run_sql(folder, queries_sql.CONTAMINATION_REPORT)
    assert_same_rows(queries.contamination_report(spark, folder), expected)
    assert any(expected["contaminated"].to_pylist())


def test_spelling_groups_match_reference_sql(spark, folder):
    expected = run_sql(folder, queries_sql.SPELLING_GROUPS)
    assert_same_rows(queries.spelling_groups(spark, folder), expected)
    assert any(expected["form"].to_pylist())


def test_jaccard_components_match_reference_sql(spark, folder):
    expected = run_sql(folder, queries_sql.JACCARD_COMPONENTS)
    assert_same_rows(queries.jaccard_components(spark, folder), expected)
    assert expected["doc_id"] != expected["component_id"]


def test_every_document_has_valid_merkle_proof(spark, folder):
    proofs_df = queries.document_proofs(spark, folder)
    valid_df = proofs_df.where(
        compute_root_from_proof("leaf", "proof") == proofs_df["root"]
    )
    assert sorted(valid_df.toPandas().doc_id) == sorted(
        read_pandas_table(folder, "documents").doc_id
    )


def test_exact_license_phrases_match_reference_sql(spark, folder):
    report = queries.license_report(spark, folder).toArrow()
    expected = run_sql(folder, queries_sql.EXACT_LICENSE_PHRASES)
    assert_same_rows(report.select(expected.column_names), expected)
    for row in report.to_pylist():
        assert set(row["base_labels"].split(",")) <= {"", *row["labels"].split(",")}
        assert (0 < row["score"] <= 1) == bool(row["labels"])


def test_page_texts_match_article_content(spark, folder):
    for page in (
        queries.page_texts(spark, folder)
        .toPandas()
        .merge(read_pandas_table(folder, "pages"))
        .iloc
    ):
        blocks = re.split(
            "</?(?:p|h1)>", re.search("(?s)<article>(.*)</article>", page.html)[1]
        )
        blocks = [
            " ".join(html.unescape(re.sub("<.*?>", " ", block)).split())
            for block in blocks
        ]
        assert page.text == "\n\n".join(filter(None, blocks)) and page.n_chars == len(
            page.text
        )


def test_identifies_languages_of_held_out_documents(spark, folder):
    result = (
        queries.document_languages(spark, folder)
        .toPandas()
        .merge(read_pandas_table(folder, "documents"))
    )
    assert result.held_out.equals(checksums(result.doc_id) % 4 == 2)
    assert (result.lang == result.lang_pred)[result.held_out].mean() > 0.98
    assert result.rejected.mean() < 0.01


def test_detects_toxicity_in_held_out_documents(spark, folder):
    result = (
        queries.toxicity_scores(spark, folder)
        .toPandas()
        .merge(read_pandas_table(folder, "labels"))
    )
    assert result.held_out.equals(checksums(result.doc_id) % 3 == 1)
    held_out = result[result.held_out]
    assert auroc(held_out.toxic, held_out.score) > 0.9
    assert (held_out.toxic == held_out.predicted).mean() > 0.95


def test_neighbours_meet_recall_threshold_against_brute_force(spark, folder):
    result = queries.embedding_neighbours(spark, folder).toPandas()
    rows = read_pandas_table(folder, "embeddings")
    unit_vectors = np.stack(rows.embedding).astype(float)
    unit_vectors /= np.linalg.norm(unit_vectors, axis=1, keepdims=True)
    similarities = pd.DataFrame(unit_vectors @ unit_vectors.T, rows.vec_id, rows.vec_id)
    query_ids = rows.vec_id[rows.vec_id % 50 == 0]
    expected = {
        (q, n) for q in query_ids for n in similarities[q].drop(q).nlargest(5).index
    }
    assert len(expected & set(zip(result.query_id, result.vec_id))) >= 0.9 * len(
        expected
    )


def test_shard_assignment_and_source_mix_cover_all_documents(spark, folder):
    docs = read_pandas_table(folder, "documents")
    sharded = queries.shard_assignment(spark, folder).toPandas().merge(docs)
    assert sharded.text_crc32.tolist() == [
        zlib.crc32(text.encode()) for text in sharded.text
    ]
    assert len(sharded) == len(docs) and set(sharded.shard) == set(range(24))
    mixed = queries.source_mix(spark, folder).toPandas()
    sources = mixed.groupby("source").agg(
        {"taken": "sum", "target": "first", "size": "max"}
    )
    assert len(mixed) == len(docs) and sources.target.sum() == pytest.approx(
        mixed["size"].sum()
    )
    assert ((sources.taken - sources.target).abs() <= sources["size"] / 2 + 1).all()


def test_archived_pages_preserve_digests(spark, folder):
    expected = run_sql(folder, queries_sql.ARCHIVED_PAGES)
    assert_same_rows(queries.archived_pages(spark, folder), expected)


def test_every_stage_handles_edge_case_rows(spark, tmp_path):
    benchmark_text = prose("item", 20)
    write_rows(tmp_path, "benchmark", [{"item_id": 1, "text": benchmark_text}])
    rows = [(n, prose(n, 100), "aa", "large" if n < 30 else None) for n in range(42)]
    rows += [
        (50, None, "aa"),
        (51, "12345", None),
        rows[0],
        (52, replace_words(rows[1][1], 1, 1), "aa"),
    ]
    rows += [(53, f"{prose(53, 50)} {benchmark_text}", None, "large")]
    docs, ids_by_stage = with_conflicting_columns(documents(spark, rows)), {}
    input_dtypes = docs.dtypes
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        docs = stored(stage(spark, docs, str(tmp_path)), name)
        ids_by_stage[name] = sorted(row.doc_id for row in docs.collect())
    assert ids_by_stage["language_id"] == [0, *range(42), 52, 53]
    assert ids_by_stage["near_dedup"] == [*range(42), 53]
    assert (
        ids_by_stage["decontamination"]
        == ids_by_stage["mixing"]
        == ids_by_stage["sharding"]
        == list(range(42))
    )
    assert docs.select("shard", "slot").distinct().count() == 42


def test_pipeline_processes_very_long_texts_without_truncation(spark, tmp_path):
    long_text = prose("long", 90_000)
    benchmark_text = prose("item", 6000)
    write_rows(tmp_path, "benchmark", [{"item_id": 1, "text": benchmark_text}])
    texts = [
        long_text,
        replace_words(long_text, 1, 50),
        f"{prose('other', 90_000)} {benchmark_text}",
    ]
    texts += [
        f"{long_text[:200_000]} {prose('unlike', 60_000)}",
        *(prose(n, 100) for n in range(20)),
    ]
    rows = [{"doc_id": n, "text": text, "lang": "aa"} for n, text in enumerate(texts)]
    write_rows(tmp_path, "documents", rows)
    result = (
        corpus_pipeline.run(spark, str(tmp_path)).select("doc_id", "text").collect()
    )
    assert dict(result) == {n: text for n, text in enumerate(texts) if n not in (1, 2)}


def test_pipeline_upsamples_high_weight_sources(spark):
    result = corpus_pipeline.run(spark, data_dir("sf0.001")).toPandas()
    assert 1 < result.doc_id.value_counts().max() <= 3
    assert result.groupby("text").doc_id.nunique().max() == 1


def test_pipeline_runs_on_empty_tables(spark, tmp_path):
    for name in ("documents", "benchmark"):
        write_rows(tmp_path, name, [])
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
