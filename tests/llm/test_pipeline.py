"""The corpus pipeline's decisions on made-up documents."""

from __future__ import annotations

import random

import corpus_pipeline
from tests.llm.conftest import SCHEMA, odd_rows, sentence, table


def planted():
    """Clean texts, exact and near copies of some, and texts that are too short."""
    rng = random.Random(4)
    clean = [(i, "\n".join(sentence(rng, 80) for _ in range(4)), f"s{i % 2}") for i in range(30)]
    exact = [(100 + i, clean[i][1].replace(" ", "\t"), "s0") for i in range(10)]
    near = [(200 + i, clean[i][1] + f" end{i}", "s1") for i in range(10, 20)]
    return clean + exact + near + [(300 + i, "too short", "s0") for i in range(5)] + [(400, None, None)]


def run(spark, tmp_path, docs):
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    return corpus_pipeline.run(spark, str(tmp_path))


def test_copies_and_junk_go_and_clean_texts_are_packed(spark, tmp_path):
    packed = run(spark, tmp_path, table(spark, planted())).collect()
    ids = {r.doc_id for r in packed}
    assert not ids & set(range(300, 401))
    assert all((i in ids) != (100 + i in ids) for i in range(10))  # one of each pair of copies
    assert all((i in ids) != (200 + i in ids) for i in range(10, 20))
    assert set(range(20, 30)) <= ids
    assert all(len(r.token_ids) == r.length <= 1024 for r in packed)


def test_columns_with_any_name_survive_all_stages_that_return_documents(spark):
    names = ["_id", "_key", "_nth", "row", "id", "key", "copy", "nth", "text_key", "place", "slot", "no_source", "a.b", "fingerprint"]
    docs = table(spark, planted())
    docs = docs.select(*docs.columns[:5], *[docs.doc_id.cast("string").alias(n) for n in names])
    for _, stage in corpus_pipeline.STAGES[:-1]:
        left = stage(spark, docs, "")
        assert left.columns == docs.columns
        rows = left.collect()
        assert rows and all(str(r.doc_id) == r[n] for r in rows for n in names)


def test_odd_and_empty_tables(spark, tmp_path):
    assert run(spark, tmp_path / "odd", table(spark, odd_rows())).count() > 0
    assert run(spark, tmp_path / "none", spark.createDataFrame([], SCHEMA)).count() == 0
