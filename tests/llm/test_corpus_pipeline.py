"""Each stage of the corpus pipeline on what the one before it kept.

All texts are made up for the tests.
"""

from __future__ import annotations

import random

import pytest

import corpus_pipeline

COLUMNS = "doc_id long, text string, lang string"
ITEM = "which river runs through the old town of Varnholt " * 2, "the Ossel, below the mill"


def _prose(seed: int, words: int) -> str:
    chance = random.Random(seed)
    return " ".join("".join(chance.choices("abcdefgh", k=chance.randint(2, 7))) for _ in range(words))


def packed_ids(packed) -> set[int | None]:
    return {doc for row in packed.select("doc_ids").collect() for doc in row.doc_ids}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """400 documents: every fourth toxic, 3 and 5 near copies of 1, 7 with a benchmark item; two odd ones."""
    texts = {i: _prose(i, 60) + (" vilest word" if i % 4 == 0 else "") for i in range(400)}
    texts[3], texts[5] = texts[1], texts[1] + " more"
    texts[7] += " " + " ".join(ITEM)
    rows = [(i, text, "aa") for i, text in texts.items()] + [(1000, None, None), (None, "", "aa")]
    root = tmp_path_factory.mktemp("corpus")
    tables = {
        "documents": spark.createDataFrame(rows, COLUMNS),
        "labels": spark.createDataFrame([(i, int(i % 4 == 0), int(i % 10 != 1)) for i in range(400)], "doc_id long, toxic int, quality int"),
        "benchmark": spark.createDataFrame([(1, *ITEM)], "item_id long, question string, answer string"),
    }
    for name, table in tables.items():
        table.write.parquet(f"{root}/{name}.parquet")
    return str(root)


def test_stages_take_effect_in_turn(spark, folder):
    stages = [stage for _, stage in corpus_pipeline.STAGES]
    docs = spark.read.parquet(f"{folder}/documents.parquet")

    def after(stage, before):
        kept = stage(spark, before, folder).checkpoint()
        assert kept.columns == docs.columns
        return kept, {r.doc_id for r in kept.collect()}

    clean, ids = after(stages[0], docs)
    wanted = {i for i in range(400) if i % 4} | {1000, None}
    assert len(ids ^ wanted) <= 8 and {1, 3, 5, 7, 1000, None} <= ids
    single, fewer = after(stages[1], clean)
    assert fewer == ids - {3, 5}
    unleaked, left = after(stages[2], single)
    assert left == fewer - {7}
    mixed, still = after(stages[3], unleaked)
    assert still == left
    poor = mixed.where("doc_id % 10 = 1 and doc_id < 400").count() / mixed.count()
    assert poor == pytest.approx(corpus_pipeline.QUALITY_WEIGHTS["poor"], abs=0.03)
    assert packed_ids(stages[4](spark, mixed, folder)) == still


def test_whole_run_gives_packed_rows(spark, folder):
    packed = packed_ids(corpus_pipeline.run(spark, folder))
    assert {1, 1000, None} <= packed and not packed & {3, 5, 7}
    assert sum(doc % 4 == 0 for doc in packed - {1000, None}) <= 5
