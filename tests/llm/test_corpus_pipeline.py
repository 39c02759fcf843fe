"""What the corpus pipeline asks of the session it runs in."""

import pandas as pd
from pyspark import SparkContext

import corpus_pipeline
from taxflow.llm import near_duplicates


def test_stages_hand_few_bytes_to_workers(spark):
    spark.conf.unset("spark.sql.execution.arrow.maxBytesPerBatch")
    docs = spark.range(40, numPartitions=1).selectExpr("id doc_id", "repeat('made up ', 50000) text")
    corpus_pipeline.write_tokens(spark, docs, "")

    def sizes(batches):
        for batch in batches:
            yield pd.DataFrame({"size": [int(batch["text"].str.len().sum())]})

    handed = [r["size"] for r in docs.mapInPandas(sizes, "size long").collect()]
    assert sum(handed) == 40 * 400_000
    assert max(handed) < 6_000_000


def test_signatures_of_a_pair_are_compared_once(spark):
    """A second comparison in the same task would need, and leave behind, a second Python worker."""
    classes = spark.range(3).selectExpr("id class", "cast(repeat(char(65 + id div 2), 640) as binary) signature")
    pairs = spark.createDataFrame([(1, 0), (2, 0)], "a long, b long")
    plausible = near_duplicates._plausible(pairs, classes, 0.8)
    assert [tuple(r) for r in plausible.collect()] == [(1, 0, 1.0)]
    assert plausible._jdf.queryExecution().optimizedPlan().toString().count("ArrowEvalPython") == 1


def test_token_files_need_one_kind_of_worker(spark, monkeypatch):
    """Rows handed over by `parallelize` pass through Python workers that no other step shares."""
    handed = []
    parallelize = SparkContext.parallelize
    monkeypatch.setattr(SparkContext, "parallelize", lambda *args, **kw: handed.append(args) or parallelize(*args, **kw))
    written = corpus_pipeline.write_tokens(spark, spark.range(3).selectExpr("id doc_id", "'made up' text"), "")
    assert [r.doc_id for r in written.orderBy("doc_id").collect()] == [0, 1, 2]
    assert not handed
