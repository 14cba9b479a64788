"""The corpus pipeline, stage by stage, on a small made-up table."""

from __future__ import annotations

import corpus_pipeline


def test_stages_keep_the_columns_and_clean_documents(spark, tmp_path):
    names = ["ada", "ben", "cleo", "dan", "eve", "fay", "gus", "hal"]
    text = lambda i: " ".join(f"{names[(i * k) % 8]}{i}{k} walked to town number{i * k}" for k in range(1, 12)) + "."
    rows = [(i, text(i), "en", f"s{i % 2}", len(text(i))) for i in range(1, 12)] + [(50, text(3), "en", "s1", 1), (51, None, None, None, None), (52, "| | |", "en", "s0", 5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    for _, stage in corpus_pipeline.STAGES[:3]:
        docs = stage(spark, docs, str(tmp_path))
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
    assert sorted(r.doc_id for r in docs.collect()) == list(range(1, 12))
    done = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert done and all(r.ids and r.text for r in done)
