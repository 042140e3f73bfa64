"""Stages of the corpus pipeline on small tables. All texts are made up for the tests."""

from __future__ import annotations

import random

import corpus_pipeline

WORDS = {"aa": "the river runs under old stone bridges while many people walk home through quiet evening streets".split(),
         "bb": "zwölf große boxer jagen viktor quer über den deich und niemand weiß warum sie heute laufen".split()}
FOREIGN = "wszyscy ludzie rodzą się wolni i równi pod względem swej godności oraz swych praw the".split()


def test_long_texts_in_other_languages_go(spark):
    draw = random.Random(2)
    rows = [(i, " ".join(draw.choices(WORDS[k], k=40)), k) for i, k in enumerate(["aa", "bb"] * 30)]
    mixed = " ".join(draw.choices(WORDS["aa"], k=40) + draw.choices(WORDS["bb"], k=40))
    half = " ".join(draw.choices(WORDS["aa"], k=40) + draw.choices(FOREIGN, k=30))
    rows += [(100, " ".join(FOREIGN * 20), None), (101, "home", None), (102, "old Xyz", None), (103, mixed, None), (104, half, None), (105, "12 !", None), (106, None, None)]
    kept = corpus_pipeline.keep_known_languages(spark, spark.createDataFrame(rows, "doc_id long, text string, lang string"), "")
    assert {r.doc_id for r in kept.collect()} == {*range(60), 101, 102, 103, 104}


def test_all_stages(spark, tmp_path):
    draw = random.Random(3)
    rows = [(i, " ".join(draw.choices(WORDS[k], k=40)), k) for i, k in enumerate(["aa", "bb"] * 30)]
    item = " ".join(draw.choices(WORDS["aa"], k=30))
    leak = " ".join([*draw.choices(WORDS["aa"], k=9), item, *draw.choices(WORDS["aa"], k=9)])
    rows += [(200, rows[0][1], "aa"), (201, rows[2][1] + " home", "aa"), (202, leak, "aa"), (203, " ".join(FOREIGN * 20), None), (204, None, None)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, item), (2, None)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    found = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert sorted(r.doc_id for r in found) == [*range(1, 60), 200]
    assert {r.doc_id: r.text for r in found}.items() <= {i: t for i, t, _ in rows}.items()
    assert all(r.decodes and r.n_tokens == len(r.ids) // 4 > 0 for r in found)
