"""The whole pipeline over small made-up tables with columns that stages use themselves."""

import random

from pyspark.sql import functions as F

import corpus_pipeline

SYLLABLES = "ba ko ri tu le mo sa ne di fu".split()


def _text(seed, n):
    pick = random.Random(seed)
    return " ".join("".join(pick.choices(SYLLABLES, k=pick.randint(1, 4))) for _ in range(n))


def test_every_stage_takes_effect(spark, tmp_path):
    footer = _text("footer", 12)
    question = _text("question", 30)
    rows = [(i, f"{_text(i, 200)}\n{footer}", "en", f"s{i % 3}") for i in range(250)]
    rows += [(1000 + i, rows[i][1], "en", "s0") for i in range(5)]  # copies
    rows += [(2000, f"{_text(2000, 80)} {question} {_text(2001, 80)}", "en", "s1")]  # holds the benchmark item
    rows += [(3000 + i, "%%% ".join(_text(3000 + i, 100).split()), "en", None) for i in range(8)]  # junk
    rows += [(4000, None, None, None), (4001, "", "en", "s1"), (4002, "short", "en", "s1")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string").withColumn(
        "n_chars", F.char_length("text").cast("long")
    )
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    labels = [(i, 1, 0) for i in range(250)] + [(3000 + i, 0, 0) for i in range(8)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    spark.createDataFrame([(1, question)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))

    mix = {r.doc_id: r for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    # The largest id that holds the shared line keeps it, so that copy is no longer close to its original.
    assert len(mix) >= 230 and set(mix) <= {*range(250), 1004}
    assert all(0 < r.taken <= 2 * r.size and r.n_chars == len(r.text) for r in mix.values())
    assert sum(footer in r.text for r in mix.values()) <= 1

    extra = docs.withColumn("kept", F.lit("k")).withColumn("n_lines", F.lit(7)).withColumn("rest", F.lit(1.5)).withColumn("size.x", F.lit(0))
    for name, stage in corpus_pipeline.STAGES[:-1]:
        extra = stage(spark, extra, str(tmp_path))
        assert extra.columns[-4:] == ["kept", "n_lines", "rest", "size.x"], name
    assert {(r.kept, r.n_lines, r.rest) for r in extra.collect()} == {("k", 7, 1.5)}
    assert corpus_pipeline.source_mix(spark, extra, str(tmp_path)).where("kept = 'k'").count() == len(mix)


def test_null_and_repeated_ids_keep_their_documents(spark, tmp_path):
    question = _text("question", 30)
    ids = [None, None, None, 7, 7, 8]
    texts = [_text(i, 60 + 10 * i) for i in range(6)]
    leaking = [(None, f"{_text(50, 40)} {question}"), (7, f"{_text(51, 40)} {question}")]
    rows = [*zip(ids, texts), *leaking, (None, texts[5]), (None, texts[0]), (7, texts[3])]
    docs = spark.createDataFrame([(*row, "s") for row in rows], "doc_id long, text string, source string")
    spark.createDataFrame([(1, question)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))

    order = lambda rows: sorted(rows, key=str)
    docs = corpus_pipeline.near_duplicates(spark, docs, str(tmp_path))
    assert order((r.doc_id, r.text) for r in docs.collect()) == order([*zip(ids, texts), *leaking])
    docs = corpus_pipeline.decontamination(spark, docs, str(tmp_path))
    assert order((r.doc_id, r.text) for r in docs.collect()) == order(zip(ids, texts))
    mix = corpus_pipeline.source_mix(spark, docs, str(tmp_path)).collect()
    assert len(mix) == 6 and all(r["size"] == len(r.text.split()) for r in mix)
