"""Tests for the corpus jobs on sample data and for the pipeline on synthetic cases."""

from collections import Counter

import duckdb
import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from carrel.llm import jobs
from carrel.llm.specifications import get_specification
from tests.helpers import to_multiset, make_df, rows, get_selected_names, submit_all
from tests.llm.corpora import make_documents, junk, random_passage, prose

# Accuracy checks for jobs without an exact SQL spec. Each query reads the job's ``result`` and must return true.
EXPECTATIONS = {
    "similar_embeddings": """
        WITH exact AS (
            SELECT q.vec_id AS query_id, v.vec_id FROM embeddings q JOIN embeddings v ON q.vec_id != v.vec_id
            WHERE q.vec_id % 20 = 0
            QUALIFY row_number() OVER (PARTITION BY q.vec_id ORDER BY -list_dot_product(q.embedding, v.embedding)) <= 20
        ) SELECT count(rank) >= 0.9 * count(*) FROM exact LEFT JOIN result USING (query_id, vec_id)""",
    "source_mix": """
        SELECT bool_and(near) AND abs(sum(target) - sum(words)) < 1e-6 FROM (
            SELECT abs(sum(taken) - max(target)) <= max(size) / 2 AS near, max(target) AS target, sum(size) AS words
            FROM result GROUP BY source)""",
    "language_model_scores": "SELECT sum(score - base_score) / sum(n_tokens) > 0.2 FROM result WHERE held_out",
    "page_texts": r"""
        SELECT bool_and(starts_with(text, regexp_extract(html, '<h1>([^<&\s]*)', 1))
            AND NOT contains(text, '©') AND NOT contains(text, 'track(')) FROM result JOIN pages USING (page_id)""",
    "document_languages": """
        SELECT avg((lang_pred = lang)::INT) > 0.97 FROM result JOIN documents USING (doc_id) WHERE held_out""",
    "toxicity_scores": """
        SELECT avg((predicted = toxic)::INT) > 0.93 FROM result JOIN labels USING (doc_id) WHERE held_out""",
    "quality_scores": """
        SELECT avg((predicted = quality)::INT) > 0.95 FROM result JOIN labels USING (doc_id) WHERE held_out""",
}


@pytest.fixture(scope="module")
def results(request, spark, sample_dir):
    return submit_all(
        lambda name: getattr(jobs, name)(spark, sample_dir).toArrow(),
        get_selected_names(request),
    )


@pytest.fixture
def database(sample_dir):
    with duckdb.connect() as connection:
        for table in ("documents", "labels", "benchmark", "pages", "embeddings"):
            connection.read_parquet(f"{sample_dir}/{table}.parquet").create_view(table)
        yield connection


@pytest.mark.parametrize(
    "name", ["benchmark_contamination", "repeated_passages", "near_duplicates"]
)
def test_exact_jobs_match_sql_spec(name, results, database):
    actual = results[name].result()
    expected = database.sql(get_specification(name))
    assert actual.column_names == expected.columns
    assert to_multiset(row.values() for row in actual.to_pylist()) == to_multiset(
        expected.fetchall()
    )


@pytest.mark.parametrize("name", EXPECTATIONS)
def test_approximate_jobs_pass_accuracy_checks(name, results, database):
    database.register("result", results[name].result())
    assert database.sql(EXPECTATIONS[name]).fetchall() == [(True,)]


ITEM = random_passage(14, "item")
SHARED = prose(6, "shared")
CLEAN_DOCS = [
    (doc_id, prose(4, doc_id), "aa", f"source{doc_id % 3}", 0) for doc_id in range(60)
]
JUNK_DOCS = [(doc_id, junk(4, doc_id), "aa", "source0", 0) for doc_id in range(60, 90)]
PLANTED_DOCS = [
    (100, CLEAN_DOCS[0][1]),
    (101, f"{CLEAN_DOCS[1][1]} Kalo."),
    (102, f"{prose(5, 102)}\n{SHARED}"),
    (103, f"{SHARED}\n{prose(5, 103)}"),
    (104, SHARED),
    (105, f"{prose(3, 105)}\n{ITEM.capitalize()}."),
    (106, None),
    (107, ""),
    (108, prose(3000, 108)),
    (None, prose(3, "no id")),
    CLEAN_DOCS[2],
]


@pytest.fixture(scope="module")
def planted_dir(spark, tmp_path_factory):
    input_dir = tmp_path_factory.mktemp("corpus")
    tables = {
        "documents": make_documents(
            spark, CLEAN_DOCS + JUNK_DOCS + PLANTED_DOCS
        ).withColumns({"score": lit("a"), "n_words": lit("b")}),
        "labels": make_df(
            spark,
            "doc_id bigint, quality int",
            [(doc_id, int(doc_id < 60)) for doc_id in range(90)],
        ),
        "benchmark": make_df(spark, "item_id bigint, text string", [(1, ITEM)]),
    }
    for name, df in tables.items():
        df.write.parquet(str(input_dir / f"{name}.parquet"))
    return str(input_dir)


def test_each_stage_removes_only_expected_documents(spark, planted_dir, monkeypatch):
    stage_inputs = []

    def capture_input(stage):
        return lambda session, docs_df, input_dir: stage_inputs.append(
            docs_df.toArrow()
        ) or stage(session, docs_df, input_dir)

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [(name, capture_input(stage)) for name, stage in corpus_pipeline.STAGES],
    )
    mixed_df = corpus_pipeline.run(spark, planted_dir)

    id_counts = [Counter(table["doc_id"].to_pylist()) for table in stage_inputs]
    removed_ids = [
        sorted(before - after) for before, after in zip(id_counts, id_counts[1:])
    ]
    assert removed_ids == [[*range(60, 90), 106, 107], [2, 100, 101], [104], [105]]
    assert all(table.schema == stage_inputs[0].schema for table in stage_inputs)
    expected_texts = {
        doc_id: text
        for doc_id, text, *_ in CLEAN_DOCS + PLANTED_DOCS
        if doc_id in id_counts[-1]
    } | {103: prose(5, 103)}
    cleaned_rows = (
        stage_inputs[-1]
        .select(["doc_id", "text", "n_chars", "score", "n_words"])
        .to_pylist()
    )
    assert to_multiset(row.values() for row in cleaned_rows) == to_multiset(
        (doc_id, text, len(text), "a", "b") for doc_id, text in expected_texts.items()
    )
    assert set(rows(mixed_df, "doc_id", "text")) <= set(expected_texts.items()) and set(
        rows(mixed_df, "copy")
    ) == {(1,), (2,), (3,)}


@pytest.mark.parametrize("stage", dict(corpus_pipeline.STAGES).values())
def test_stages_handle_empty_input(spark, planted_dir, stage):
    assert rows(stage(spark, make_documents(spark, []), planted_dir)) == []
