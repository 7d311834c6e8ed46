"""The whole pipeline on documents made up for the test."""

import random

import corpus_pipeline
from actaflow.llm import bpe
from actaflow.llm.wordcache import tokenizer_path


def test_every_stage_takes_effect_and_keeps_the_columns(spark, tmp_path, monkeypatch):
    rng = random.Random(3)
    vocabulary = ["".join(rng.choices("aeioulnrst", k=rng.randrange(3, 9))) for _ in range(3000)]
    good = lambda: " ".join(rng.choices(vocabulary, k=80)) + "."
    texts = {i: good() if i % 2 else "$$$ 1 " * rng.randrange(20, 60) for i in range(400)}
    passage = good()
    texts |= {1001: good() + " " + passage + " " + good(), 1003: texts[1]}
    # A line that every page of one site has.
    texts |= {i: f"{good()}\nAll rights reserved by this site\n{good()}" for i in range(2001, 2101, 2)}
    names = ["doc_id", "text", "lang", "source", "n_chars", "row_id", "row_hash", "text_hash", "row"]
    rows = [(i, t, "en", "site" if i > 2000 else f"s{i % 50}", len(t), i + 1, "a", "b", "c") for i, t in texts.items()]
    table = lambda rows, schema, name: spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/{name}.parquet")
    table(rows, "doc_id long, text string, lang string, source string, n_chars long, row_id long, row_hash string, text_hash string, row string", "documents")
    table([(i, i % 2) for i in texts], "doc_id long, quality int", "labels")
    table([(1, passage)], "item_id long, text string", "benchmark")

    kept = {}

    def watched(name, stage):
        def run(spark, docs, root):
            out = stage(spark, docs, root)
            kept[name] = {r.doc_id: r for r in out.collect()}
            return out
        return run

    monkeypatch.setattr(corpus_pipeline, "STAGES", [(n, watched(n, s)) for n, s in corpus_pipeline.STAGES])
    tokens = corpus_pipeline.run(spark, str(tmp_path))
    good_ids = {i for i in texts if i % 2}
    judged, lines, single, clean, coded = kept.values()
    assert judged.keys() == lines.keys() == good_ids
    assert sum("All rights" in r.text for r in judged.values()) == 50 and sum("All rights" in r.text for r in lines.values()) == 1
    assert single.keys() == good_ids - {1003} and clean.keys() == single.keys() - {1001} == coded.keys()
    for rows in (judged, lines, single, clean):
        assert all(list(r.asDict()) == names and (r.row_id, r.row_hash, r.text_hash, r.row) == (i + 1, "a", "b", "c") for i, r in rows.items())
    decoded = tokens.select("doc_id", bpe.decode(tokens["ids"], tokenizer_path("word_bpe_49k.json")).alias("text")).collect()
    assert len(decoded) == len(clean) and all(r.text for r in decoded)
