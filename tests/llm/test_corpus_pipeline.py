from __future__ import annotations

import random

import corpus_pipeline


def test_every_stage_works_on_what_the_one_before_kept(spark, tmp_path):
    """The address below is made up for this test."""
    rng = random.Random(2)
    prose = lambda n: " ".join(f"{rng.choice('bcdfgh')}{rng.randrange(2000)}" for _ in range(n))
    item = prose(40)
    copy = prose(300)
    rows = [(i, prose(120), "en", "a", 0) for i in range(20)]
    rows += [(30, copy, "en", "a", 0), (31, copy + " more", "en", "b", 0), (32, f"{prose(80)} {item} {prose(9)}", "en", "b", 0)]
    rows += [(33, "too short", "en", "b", 0), (34, None, None, None, None), (35, prose(90) + " joe@example.com", "en", "b", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(0, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    kept = docs
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, kept, str(tmp_path))
        assert kept.columns == docs.columns
    rows = {r.doc_id: r for r in kept.collect()}
    assert set(rows) == {*range(20), 30, 35}
    assert rows[35].text.endswith(" <email>") and rows[35].n_chars == len(rows[35].text)
    assert {r.doc_id for r in corpus_pipeline.run(spark, str(tmp_path)).collect()} == set(rows)


def test_a_copy_with_a_fifth_more_text_is_a_near_copy(spark):
    words = [f"w{i}" for i in range(604)]
    other = [f"x{w}" for w in words]
    texts = {1: words[:494], 2: words, 3: other, 4: other[:474]}  # 490 and 470 of 600 sequences in common
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in texts.items()], "doc_id long, text string")
    assert sorted(r.doc_id for r in corpus_pipeline.drop_near_copies(spark, docs, "").collect()) == [1, 3, 4]
