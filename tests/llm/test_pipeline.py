"""The corpus pipeline stage by stage on documents made up for the test, with odd rows in every stage."""

import random

import pytest

import corpus_pipeline

WORDS = [a + b for a in "lo mi ra ten su ka dor vel".split() for b in "ba ne li rok sta um ix ola".split()]


def text_of(rng, n=120):
    return " ".join(rng.choices(WORDS, k=n))


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    base, rng = str(tmp_path_factory.mktemp("tables")), random.Random(8)
    item, passage = text_of(rng, 40), text_of(rng, 60)
    near = text_of(rng)
    texts = {k: text_of(rng) for k in range(10)}
    texts |= {20: near, 21: near, 22: near + " end", 30: text_of(rng) + " " + item + " " + text_of(rng), 40: texts[0] + " " + passage + " " + text_of(rng), 41: text_of(rng) + " " + passage}
    texts |= {50: "too short", 51: "", 52: None, 53: "again " * 200}
    rows = [(i, t, "en", "src", None if t is None else len(t), 7) for i, t in texts.items()] + [(None, text_of(rng), None, None, 5, None)] + [(9, texts[9], "en", "src", len(texts[9]), 7)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, n_chars bigint, n_words int")
    docs.write.parquet(f"{base}/documents.parquet")
    docs.limit(0).write.parquet(f"{base}/none.parquet")
    spark.createDataFrame([(1, item), (2, None)], "item_id bigint, text string").write.parquet(f"{base}/benchmark.parquet")
    spark.createDataFrame([(1, 1, 0), (2, None, None)], "doc_id bigint, quality int, toxic int").write.parquet(f"{base}/labels.parquet")
    return base, texts, passage


def test_every_stage_does_its_work_and_keeps_clean_documents(spark, folder):
    base, texts, passage = folder
    docs = spark.read.parquet(f"{base}/documents.parquet")
    columns, ids = docs.columns, []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, base).cache()
        assert docs.columns == columns
        ids.append(sorted(-1 if r.doc_id is None else r.doc_id for r in docs.collect()))
    clean = [-1, *range(9), 9, 9]
    assert ids[0] == [*clean, 20, 21, 22, 30, 40, 41]
    assert ids[1] == [*clean, 20, 30, 40, 41]
    assert ids[2] == ids[1] and ids[3] == [*clean, 20, 40, 41]
    left = {r.doc_id: r for r in docs.collect()}
    assert all(left[k].text == texts[k] and left[k].n_chars == len(texts[k]) for k in [*range(10), 20])
    assert passage in left[40].text or passage not in left[41].text
    assert texts[0] not in left[40].text and left[40].n_chars == len(left[40].text)
    tokens = corpus_pipeline.STAGES[-1][1](spark, docs, base)
    assert tokens.count() == len(ids[3]) and tokens.where("n_tokens = 0").isEmpty()


def test_empty_tables_and_null_texts_pass_all_stages(spark, folder):
    base = folder[0]
    for rows in (spark.read.parquet(f"{base}/none.parquet"), spark.read.parquet(f"{base}/documents.parquet").where("text is null")):
        for _, stage in corpus_pipeline.STAGES[1:-1]:
            kept = stage(spark, rows, base)
            assert sorted(map(tuple, kept.collect())) == sorted(map(tuple, rows.collect()))


def test_run_joins_the_stages(spark, folder):
    assert corpus_pipeline.run(spark, folder[0]).count() == 15
