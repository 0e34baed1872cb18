"""The whole corpus pipeline, row by row. Added documents are made up for the test from halves of stored ones."""

from __future__ import annotations

import os
import tempfile
from collections import Counter

import corpus_pipeline
from orderflow.llm.quality import keep_good
from orderflow.llm.tables import read, saved
from tests.conftest import data_dir


def test_every_stage_takes_effect(spark, monkeypatch):
    source, folder = data_dir("sf0.001"), tempfile.mkdtemp(prefix="corpus-")
    docs, benchmark = read(spark, source, "documents"), read(spark, source, "benchmark")
    good = [r.text.split() for r in keep_good(docs.filter("lang = 'en'")).orderBy("doc_id").collect() if len(r.text.split()) >= 120]
    item = max((r.text for r in benchmark.collect() if r.text), key=len)

    def text(i, between=""):
        return " ".join([*good[i][:60], between, *good[i + 1][-60:]])

    copied = text(0)
    added = {9000: copied, 9001: copied, 9002: copied.replace(good[0][30], "otherword", 1), 9003: text(2, item),
             9004: text(4, "Write to made.up@example.org today."), 9005: None, 9006: "", 9007: "# * | " * 100}
    rows = spark.createDataFrame([(i, t, "en", None, len(t or "")) for i, t in added.items()],
                                 "doc_id long, text string, lang string, source string, n_chars long")
    docs.unionByName(rows.select(*(rows[f.name].cast(f.dataType).alias(f.name) for f in docs.schema))).write.parquet(
        os.path.join(folder, "documents.parquet"))
    benchmark.write.parquet(os.path.join(folder, "benchmark.parquet"))

    stages = {}

    def kept(rows, name):
        stages[name] = saved(rows, name)
        return stages[name]

    monkeypatch.setattr(corpus_pipeline, "saved", kept)
    stream = corpus_pipeline.run(spark, folder)
    assert stream.columns == [*docs.columns, "position"]
    assert all(rows.columns == docs.columns for rows in stages.values())
    texts = {name.removeprefix("corpus-"): {r.doc_id: r.text for r in rows.collect()} for name, rows in stages.items()}
    before = {r.doc_id: r.text for r in docs.collect()} | added
    left = {name: set(added) & set(found) for name, found in texts.items()}
    assert left == {"quality": {9000, 9001, 9002, 9003, 9004}, "near_duplicates": {9000, 9003, 9004},
                    "benchmark_leaks": {9000, 9004}, "privacy": {9000, 9004}}
    # Up to the privacy stage texts stay as they are; there, only private spans change.
    for name in ("quality", "near_duplicates", "benchmark_leaks"):
        assert all(before[i] == found for i, found in texts[name].items())
    assert texts["privacy"].keys() == texts["benchmark_leaks"].keys()
    assert "<email>" in texts["privacy"][9004] and "made.up@example.org" not in texts["privacy"][9004]
    assert texts["privacy"][9000] == copied

    placed = stream.collect()
    assert all(texts["privacy"][r.doc_id] == r.text for r in placed)
    assert set(Counter(r.doc_id for r in placed).values()) <= {1, 2}
    positions = [r.position for r in placed]
    assert positions == sorted(positions) and 0 <= positions[0] and positions[-1] < 1
