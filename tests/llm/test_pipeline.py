"""The corpus pipeline as a whole: missing labels, restarts, and columns named like its own."""

from __future__ import annotations

import os
import random

import pytest

import corpus_pipeline


def text(seed: int, n: int = 50) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefgh", k=rng.randint(2, 7))) for _ in range(n))


#: Names that the stages use for columns of their own.
OWN_NAMES = ["language", "confidence", "entropy", "rejected", "scored_text", "toxicity", "row", "id_order", "others"]
OWN_NAMES += ["spans", "document", "near_duplicate_row", "fingerprint", "component_id", "bits", "anchor"]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Made-up documents: every tenth is toxic by a word of its own, every seventh copies the one before."""
    folder = str(tmp_path_factory.mktemp("corpus"))
    rows = [(n, text(n - (n % 7 == 0)) + " zonkbad" * (n % 10 == 3), "aa", *(f"{c}{n}" for c in OWN_NAMES)) for n in range(1, 141)]
    rows += [(200, None, None, *OWN_NAMES), (201, "", "aa", *OWN_NAMES), (202, "123 !", None, *OWN_NAMES)]
    schema = "doc_id BIGINT, text STRING, lang STRING, " + ", ".join(f"`{c}` STRING" for c in OWN_NAMES)
    spark.createDataFrame(rows, schema).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(n, int(n % 10 == 3)) for n in range(1, 141)], "doc_id BIGINT, toxic INT").write.parquet(f"{folder}/labels.parquet")
    return folder


def test_each_stage_keeps_what_it_should_with_all_columns(spark, folder, tmp_path):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    letters = set(range(1, 141))
    clean = {n for n in letters if n % 10 != 3}
    expected = [letters, clean, None, None]
    for k, (_, stage) in enumerate(corpus_pipeline.STAGES[:4]):
        stage(spark, docs, folder).write.parquet(f"{tmp_path}/{k}")
        kept = spark.read.parquet(f"{tmp_path}/{k}")
        assert kept.columns == docs.columns
        rows = kept.collect()
        assert all(r[c] == f"{c}{r.doc_id}" for r in rows for c in OWN_NAMES)
        ids = {r.doc_id for r in rows}
        if k == 2:  # one of each pair of copies, where both are clean
            pairs = {n for n in clean if n % 7 == 0 and n - 1 in clean}
            assert len(ids) == len(rows) == len(clean) - len(pairs) and not any({n, n - 1} <= ids for n in pairs)
        elif expected[k]:
            assert ids == expected[k]
        docs = kept
    packed = corpus_pipeline.STAGES[4][1](spark, docs, folder)
    assert {r.doc_id for r in packed.select("doc_id").collect()} == {r.doc_id for r in docs.select("doc_id").collect()}


def test_documents_stay_without_labels(spark, folder, tmp_path):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for n, labels in enumerate([[], [(1, 1)], [(1, None)]]):
        spark.createDataFrame(labels, "doc_id BIGINT, toxic INT").write.parquet(f"{tmp_path}/{n}/labels.parquet")
        assert corpus_pipeline.drop_toxic(spark, docs, f"{tmp_path}/{n}").count() == docs.count()


def test_a_stopped_run_goes_on_after_its_last_finished_stage(spark, folder, tmp_path, monkeypatch):
    done, stages = [], corpus_pipeline.STAGES

    def counted(name, stage, fails=False):
        def run(spark, docs, sf_dir):
            done.append(name)
            if fails:
                raise RuntimeError("stopped for the test")
            return stage(spark, docs, sf_dir)

        return name, run

    monkeypatch.setattr(corpus_pipeline, "STAGES", [counted(*stages[0]), counted(*stages[1], fails=True)])
    with pytest.raises(RuntimeError):
        corpus_pipeline.run(spark, folder, str(tmp_path))
    monkeypatch.setattr(corpus_pipeline, "STAGES", [counted(*s) for s in stages[:2]])
    first = corpus_pipeline.run(spark, folder, str(tmp_path))
    assert done == [stages[0][0], stages[1][0], stages[1][0]]
    assert first.count() == corpus_pipeline.run(spark, folder, str(tmp_path)).count() and len(done) == 3
    assert len(os.listdir(tmp_path)) == 2
