"""Each stage of the corpus pipeline over small made-up tables with nulls, repeated
rows and columns whose names the operators use themselves."""

import random

import pytest

import corpus_pipeline as pipeline

RNG = random.Random(9)
WORDS = ["".join(RNG.choices("abcdefgh", k=RNG.randint(2, 7))) for _ in range(400)]
NAMES = "text string, doc_id long, Score string, toxic_spans int, n_lines string, n_dropped int, copy_id int, leak_id int, first_id int, n_chars int"


def prose(n):
    return " ".join(RNG.choices(WORDS, k=n))


BASE, ITEM, LINE = prose(100), prose(30), prose(12)
TEXTS = [BASE, BASE + " end", "", None, prose(50) + " " + ITEM + " " + prose(50), "grobian " * 5 + prose(30)] + [f"{prose(20)}\n{LINE}" for _ in range(6)]
ROWS = [(text, i, f"own {i}", i, f"own {i}", i, i, i, i, -1) for i, text in enumerate(TEXTS)]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame([(7, ITEM), (8, None)], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    # Made-up labels: documents with one made-up rude word are toxic.
    labelled = [(1000 + i, ("grobian " if i % 2 else "") + prose(30)) for i in range(200)]
    spark.createDataFrame([(i, i % 2) for i, _ in labelled], "doc_id long, toxic int").write.parquet(f"{path}/labels.parquet")
    docs = ROWS + [(None, None, None, None, None, None, None, None, None, None), ROWS[0]] + [(t, i, *[None] * 8) for i, t in labelled]
    spark.createDataFrame(docs, NAMES).write.parquet(f"{path}/documents.parquet")
    return path


def rows(frame):
    return {r.doc_id: tuple(r) for r in frame.collect() if (r.doc_id or 0) < 1000}


@pytest.mark.parametrize("stage, gone", [(pipeline.drop_toxic, {5}), (pipeline.drop_near_copies, {1}), (pipeline.drop_contaminated, {4})])
def test_filters_drop_what_they_should_and_change_nothing_else(spark, folder, stage, gone):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    kept = stage(spark, docs, folder)
    assert kept.columns == docs.columns
    assert rows(kept) == {i: row for i, row in rows(docs).items() if i not in gone}
    assert kept.where("doc_id = 0").count() == 2 and stage(spark, docs.limit(0), folder).count() == 0


def test_shared_lines_leave_all_rows_and_other_columns(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    kept, before = rows(pipeline.drop_shared_lines(spark, docs, folder)), rows(docs)
    assert {i: row[2:9] for i, row in kept.items()} == {i: row[2:9] for i, row in before.items()}
    assert [i for i in kept if LINE in kept[i][0]] == [11] and all(row[9] == len(row[0]) for row in kept.values())


def test_the_whole_pipeline_packs_what_is_left(spark, folder):
    packed = {r.doc_id for r in pipeline.run(spark, folder).select("doc_id").distinct().collect() if (r.doc_id or 0) < 1000}
    assert packed == {None, *range(12)} - {1, 4, 5}
