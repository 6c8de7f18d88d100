"""The corpus pipeline on a small made-up corpus with odd rows."""

import os
import random

import corpus_pipeline


def made_up_tables(spark, folder, copies=1):
    rng = random.Random(4)
    word = lambda: "".join(rng.choices("abcdefghijklmnop", k=6))
    item = " ".join(word() for _ in range(25))
    texts = {i: " ".join(word() for _ in range(rng.randrange(60, 120))) for i in range(120)}
    for i in range(0, 40):
        texts[i] += " zorknaking zorknaks zorknak"  # an invented insult
    texts[50] = texts[51]
    texts[60] += " " + item
    texts[70] += " card 4111111111111111"  # a published test number
    rows = [(i, t, "en", f"s{i % 4}", len(t)) for i, t in texts.items()] * copies
    rows += [(200, None, None, None, None), (201, "", None, "s1", 0), (202, "", None, "s1", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(i, int(i < 40), 1) for i in range(0, 120, 1)], "doc_id long, toxic int, quality int") \
        .write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, item), (2, None)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return texts


def test_each_stage_takes_effect(spark, tmp_out):
    texts = made_up_tables(spark, tmp_out)
    mixed = corpus_pipeline.run(spark, tmp_out).collect()
    kept = {r.doc_id for r in mixed}
    assert not kept & set(range(40)), "toxic"
    assert 50 in kept and 51 not in kept, "near-duplicate"
    assert 60 not in kept, "benchmark"
    assert {200} == kept & {200, 201, 202}, "rows without text are copies of each other"
    clean = set(range(40, 120)) - {51, 60} | {200}
    # the source with the least weight has more than the mix takes; all others are taken whole
    assert kept <= clean and {i for i in clean if i % 4 != 2} <= kept
    changed = {r.doc_id for r in mixed if r.text != texts.get(r.doc_id)}
    assert changed == {70} and all("4111111111111111" not in (r.text or "") for r in mixed)
    assert all(0 <= r.position <= 1 for r in mixed)


def test_stages_keep_the_columns(spark, tmp_out):
    made_up_tables(spark, tmp_out, copies=2)
    docs = spark.read.parquet(os.path.join(tmp_out, "documents.parquet"))
    for name, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs, tmp_out).columns == docs.columns, name
        assert stage(spark, docs.limit(0), tmp_out).count() == 0, name
