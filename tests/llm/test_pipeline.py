from __future__ import annotations

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.support import (
    index_by_id,
    replace_random_words,
    create_df,
    random_words,
    random_text,
)
from tests.support import assert_rows_equal
from tests.test_lost_work import simulate_executor_loss
from varvelake.llm.tables import CORPUS_SCHEMAS
from varvelake.sources.scratch import materialize


def write_corpus(
    spark, data_dir, texts: dict[int, str | None], labels: dict[int, int]
) -> str:
    documents = [
        (n, text, "en", None, text and len(text) or None) for n, text in texts.items()
    ]
    tables = {
        "documents": documents,
        "labels": [(n, label, 0) for n, label in labels.items()],
    }
    for name, rows in tables.items():
        create_df(spark, rows, CORPUS_SCHEMAS[name]).write.parquet(
            f"{data_dir}/{name}.parquet"
        )
    return str(data_dir)


def test_each_stage_processes_previous_stage_output(spark, tmp_path, monkeypatch):
    clean = {n: random_text(200, n) for n in range(150)}
    low_quality = {200 + n: " | ".join(random_words(60, -n - 1)) for n in range(10)}
    unique_text = random_text(100, "own")
    # The email address is synthetic test data.
    test_cases = {
        300: None,
        301: "too short",
        302: clean[1],
        303: replace_random_words(clean[2].split(), 1, 0),
        304: f"{unique_text} {' '.join(clean[3].split()[20:80])}",
        305: " ".join(clean[4].split()[:90]),
        306: f"{random_text(60, 'letter')} jo@mail.example.com",
    }
    labels = dict.fromkeys(clean, 1) | dict.fromkeys(list(low_quality)[:5], 0)
    data_dir = write_corpus(spark, tmp_path, clean | low_quality | test_cases, labels)
    conflicting_columns = dict.fromkeys(
        ["kept", "removed", "pseudonyms", "row"], F.lit("mine")
    )
    docs_df = spark.read.parquet(f"{data_dir}/documents.parquet").withColumns(
        conflicting_columns
    )
    schema, results = docs_df.dtypes, []
    for _, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == schema
        docs_df = materialize(stage(spark, docs_df, data_dir))
        results.append(index_by_id(docs_df))

    remaining_ids = [set(result) - set(clean) for result in results]
    assert remaining_ids == [
        {302, 303, 304, 305, 306},
        {304, 305, 306},
        *[{304, 306}] * 3,
    ]
    final_docs = results[3]
    assert {n: final_docs[n]["text"] for n in clean} == clean and final_docs[304][
        "text"
    ] == unique_text
    assert "jo@mail" not in final_docs[306]["text"] and "@" in final_docs[306]["text"]
    assert all(row["n_chars"] == len(row["text"]) for row in final_docs.values())
    assert {final_docs[0][name] for name in conflicting_columns} == {"mine"}

    def write_after_executor_loss(
        *args, original_write=DataFrameWriter.parquet, **options
    ):
        simulate_executor_loss(spark)
        original_write(*args, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", write_after_executor_loss)
    assert_rows_equal(corpus_pipeline.run(spark, data_dir), docs_df)


@pytest.mark.parametrize(
    "name, surviving_ids",
    [
        ("quality_rules", [None, 3, 3, 4, 5]),
        ("near_dedup", [None, None, 1, 2, 3, 5]),
        ("substring_dedup", [None, None, 1, 2, 3, 3, 5]),
        ("pii", [None, None, 1, 2, 3, 3, 4, 5]),
        ("packing", [None, None, 1, 2, 3, 3, 4, 5]),
    ],
)
def test_each_stage_handles_edge_case_rows_in_isolation(
    spark, tmp_path, name, surviving_ids
):
    duplicate_row = (3, random_text(80, "twice"))
    texts = [
        (None, None),
        (None, random_text(80, "no id")),
        (1, None),
        (2, ""),
        duplicate_row,
        duplicate_row,
    ]
    texts += [(4, duplicate_row[1]), (5, random_text(60_000, "long"))]
    schema = (
        f"{CORPUS_SCHEMAS['documents']}, part int, piece int, class_id int, `a.b` int"
    )
    rows = [
        (*row, None, None, row[1] and len(row[1]) or None, 1, 2, 3, 4) for row in texts
    ]
    docs_df = create_df(spark, rows, schema)
    result_df = dict(corpus_pipeline.STAGES)[name](
        spark, docs_df, write_corpus(spark, tmp_path, {}, {})
    )
    if name == "packing":
        result_df = result_df.filter("piece = 0")
    else:
        assert result_df.dtypes == docs_df.dtypes
        assert result_df.drop("n_chars").exceptAll(docs_df.drop("n_chars")).isEmpty()
    assert_rows_equal(result_df.select("doc_id"), zip(surviving_ids))


def test_empty_corpus(spark, tmp_path):
    assert_rows_equal(
        corpus_pipeline.run(spark, write_corpus(spark, tmp_path, {}, {})), []
    )
