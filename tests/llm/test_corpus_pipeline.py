from collections import Counter

import pytest

import corpus_pipeline


def test_stages_keep_columns_and_reach_tokens(spark, small_dir, workdir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    columns, counts = docs.columns, [docs.count()]
    for i, (_, stage) in enumerate(corpus_pipeline.STAGES):
        stage(spark, docs, small_dir).write.parquet(f"{workdir}/{i}")
        docs = spark.read.parquet(f"{workdir}/{i}")
        counts.append(docs.count())
        assert docs.columns == (columns if i < 4 else ["doc_id", "start", "n_tokens", "ids_crc32"])
    assert counts[0] > counts[1] > counts[2] >= counts[3] == counts[4] == counts[5] > 0


@pytest.mark.parametrize("labels", ["quality is null", "quality = 0", "quality = 1", "quality = 0 or doc_id = {good}"])
def test_no_document_is_lost_without_a_quality_model(spark, small_dir, workdir, labels):
    docs, known = (spark.read.parquet(f"{small_dir}/{t}.parquet") for t in ("documents", "labels"))
    good = known.where("quality = 1").agg({"doc_id": "min"}).first()[0]
    known.where(labels.format(good=good)).write.parquet(f"{workdir}/labels.parquet")
    assert corpus_pipeline.keep_good_text(spark, docs, workdir).count() == docs.count()


def test_rows_without_or_with_shared_ids(spark, workdir):
    """The texts are made up for this test."""
    item = "which of these seven rivers runs through the largest number of capital cities"
    text, near, other, more = (" ".join(f"{w}{i}" for i in range(60)) for w in ("a", "a", "b", "c"))
    near += " end"
    leak = f"before {item} after"
    rows = [
        (1, text), (1, text), (1, other), (None, text), (None, near), (None, more), (None, more), (5, near),
        (6, leak), (6, "clean text under the same id"), (None, leak + " again"), (7, None), (8, None), (9, ""), (None, None), (None, None),
    ]
    clashing = "place string, key int, row int, first int, component_id int, no_id int"
    spark.createDataFrame([(i, t, "s", "x", 1, 2, 3, 4, 5) for i, t in rows], f"doc_id long, text string, source string, {clashing}").repartition(3).write.parquet(f"{workdir}/documents")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{workdir}/benchmark.parquet")
    docs = spark.read.parquet(f"{workdir}/documents")
    found = [(r.doc_id, r.text) for r in corpus_pipeline.drop_benchmark_leaks(spark, docs, workdir).collect()]
    assert Counter(found) == Counter(r for r in rows if item not in (r[1] or ""))
    found = [(r.doc_id, r.text) for r in corpus_pipeline.drop_near_duplicates(spark, docs, workdir).collect()]
    one_each = [(1, text), (1, other), (None, more), (6, leak), (6, "clean text under the same id"), (7, None), (8, None), (9, ""), (None, None)]
    assert Counter(found) == Counter(one_each)
