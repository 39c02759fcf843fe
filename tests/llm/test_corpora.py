"""Archives, mixing, near duplicates and the trained classifiers on small tables with odd rows."""

import hashlib
import itertools
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from taxflow.llm import mixing, near_duplicates, perplexity, text_quality, toxicity, warc
from taxflow.llm.common import in_fold, read_table

LONG = "<p>" + "page " * 50_000


def test_archive_round_trip(spark):
    same = "<p>" + "s" * 100
    pages = [(1, None, None), (2, "http://a b\r\n/", "x"), (5, "u", same), (3, "u", same), (None, "u", same), (3, "u", same),
             (6, "é", LONG), (7, "u", "x"), (8, "u", "é" * 50), (9, "u", "é" * 50)]
    table = spark.createDataFrame(pages, "page_id long, url string, html string").withColumn("digest", F.lit("own"))
    rows = sorted(map(tuple, warc.archived_records(table).collect()), key=repr)
    expected = []
    for page, _, html in pages:
        data = (html or "").encode()
        first = {same: 3, "é" * 50: 8}.get(html)
        kept = first is None or page == first
        expected.append((page, len(data), hashlib.sha256(data).hexdigest(), "response" if kept else "revisit", None if kept else first))
    assert rows == sorted(expected, key=repr)
    assert warc.archived_records(table.limit(0)).count() == 0


def test_damaged_archives_are_refused(spark, tmp_dir):
    warc.write_archives(spark.createDataFrame([(1, "u", "hello"), (2, "u", "world")], "page_id long, url string, html string"), f"{tmp_dir}/a")
    [archive] = [r.content for r in spark.read.format("binaryFile").load(f"{tmp_dir}/a").collect()]
    records = list(warc.archive_frames(archive))
    assert [warc.parse_record(r)[-1] for r in records] == [b"hello", b"world"]
    with pytest.raises(ValueError, match="ends inside"):
        list(warc.archive_frames(archive[:-20]))
    for damaged in (records[0][:-1], records[0].replace(b"hello", b"jello"), records[0].replace(b"WARC-Type: ", b"WARC Type "), b"x"):
        with pytest.raises(ValueError):
            warc.parse_record(damaged)


def test_mix_meets_targets(spark):
    rows = [(i, "w " * (1 + i % 7), s) for i, s in enumerate(["a"] * 400 + ["b"] * 30 + ["c"] * 30 + [None] * 5)] + [(None, None, "d"), (0, "", "b")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").withColumn("size", F.lit("own"))
    mixed = mixing.mix_sources(docs)
    by_id = docs.select(F.col("doc_id").alias("id"), "source", F.length("text").alias("chars"))
    found = mixed.join(by_id, (F.col("doc_id") == F.col("id")) & (F.col("chars") == 2 * F.col("size"))).groupBy("source").agg(
        F.first("source_size").alias("size"), F.first("target").alias("target"), F.sum("taken").alias("taken"))
    sizes = {r.source: r for r in found.collect()}
    total = sum(r["size"] for r in sizes.values())
    assert sum(r.target for r in sizes.values()) == pytest.approx(1.5 * total)
    for r in sizes.values():
        assert r.taken == round(r.target) or abs(r.taken - r.target) <= 0.5
        assert r.target <= 2 * r["size"]
    assert mixed.where("taken > 2 * size").count() == 0 and mixed.count() == len(rows)
    assert sorted(map(tuple, mixed.collect()), key=repr) == sorted(map(tuple, mixing.mix_sources(docs).collect()), key=repr)
    texts = mixing.mixed_documents(docs)
    assert texts.columns == docs.columns
    words = {r.source: r.words for r in texts.groupBy("source").agg(F.sum(mixing.word_count(F.col("text"))).alias("words")).collect()}
    assert words == {s: r.taken for s, r in sizes.items() if r.taken}
    assert mixing.mix_sources(docs.limit(0)).count() == 0


def _groups(texts, shingle_words):
    """Smallest id reachable over links, by comparing all pairs."""
    sets = {}
    for i, text in texts.items():
        words = (text or "").lower().split()
        size = min(shingle_words, len(words))
        sets[i] = {tuple(words[k:k + size]) for k in range(len(words) - size + 1)} if words else set()
    group = {i: i for i in texts}
    for a, b in itertools.combinations(sorted(sets), 2):
        common = len(sets[a] & sets[b])
        if common and 100 * common >= 80 * (len(sets[a]) + len(sets[b]) - common):
            low, high = sorted((group[a], group[b]))
            group = {i: low if g == high else g for i, g in group.items()}
    return {i: (len(sets[i]), group[i]) for i in texts}


def test_near_duplicates_match_all_pairs(spark):
    rng = random.Random(4)
    words = [f"w{n}" for n in range(400)]
    base = [rng.choice(words) for _ in range(120)]
    texts = dict(enumerate([None, "", "one", "ONE", "two words", "two  Words", " ".join(base), " ".join(base) * 50]))
    for _ in range(60):  # Copies with more and more changes, so similarities lie on both sides of the limit.
        copy = [rng.choice(words) if rng.random() < 0.07 else w for w in base]
        texts[len(texts)] = " ".join(copy)
    for _ in range(20):
        texts[len(texts)] = " ".join(rng.choices(words, k=rng.randint(1, 80)))
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string").withColumn("class", F.lit("own"))
    rows = near_duplicates.near_duplicate_report(docs, shingle_words=2).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in rows} == _groups(texts, 2)
    assert all(r.kept == (r.doc_id == r.component_id) for r in rows)
    kept = near_duplicates.without_near_duplicates(docs, shingle_words=2)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {i for i, (_, group) in _groups(texts, 2).items() if i == group}
    assert near_duplicates.near_duplicate_report(docs.limit(0)).count() == 0


def test_short_words_hash_alike_after_longer_ones():
    sketcher = near_duplicates.Sketcher(2)
    before = sketcher.sketch("a b c")
    sketcher.sketch("some longer words")
    assert sketcher.sketch("a b c") == before


def test_repeated_rows_leave_one(spark):
    docs = spark.createDataFrame([(1, "a b c d e f")] * 3 + [(None, "a b c d e f"), (2, None), (2, None)], "doc_id long, text string")
    assert sorted(map(tuple, near_duplicates.without_near_duplicates(docs).collect())) == [(1, "a b c d e f"), (2, None), (2, None)]


def _accuracy(scores, labels, name, limit):
    rows = scores.where("held_out").join(labels.where(F.col(name).isNotNull()), "doc_id").select("score", name).collect()
    return np.mean([(r.score >= limit) == bool(r[name]) for r in rows]), len(rows)


@pytest.mark.parametrize("scores, name, limit", [(toxicity.toxicity_scores, "toxic", 0.5), (text_quality.quality_scores, "quality", 0.7)])
def test_held_out_accuracy(spark, scores, name, limit):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    docs, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    accuracy, rows = _accuracy(scores(docs, labels), labels, name, limit)
    assert rows > 500 and accuracy > 0.97
    odd = spark.createDataFrame([(1, None), (2, ""), (None, "x" * 50_000)], "doc_id long, text string").withColumn("score", F.lit("own"))
    untrained = scores(odd, labels.limit(0)).collect()
    assert len(untrained) == 3 and all(0 <= r.score <= 1 for r in untrained)


def test_perplexity_bands_reject_bad_texts(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    rules = perplexity.document_quality_rules(spark, folder).where("NOT base_failed")
    rows = rules.join(read_table(spark, folder, "labels").where("quality IN (0, 1)"), "doc_id").groupBy("quality").agg(
        F.count("*").alias("texts"), F.count_if(~F.col("kept")).alias("rejected")).collect()
    bad, good = sorted(rows, key=lambda r: r.quality)
    assert bad.rejected > 0.2 * bad.texts and good.rejected < 0.01 * good.texts, (bad, good)


def test_all_texts_vote(spark):
    texts = spark.range(90_000).select(F.concat(F.lit("horrible "), F.col("id") % 3).alias("text"))
    labelled = spark.createDataFrame([("horrible", 1), ("fine", 0)], "text string, label int")
    rows = {tuple(r.hits): (r.texts, r.clean, r.toxic) for r in toxicity.counted_hits(texts, labelled, ["horr"]).collect()}
    assert rows == {(0,): (90_000, 0, 1), (): (0, 1, 0)}


def test_sampled_labels_keep_the_share_of_classes():
    known = np.array([[40.0, 10.0], [10.0, 40.0]])
    assert (known * toxicity.class_weights(known, {0: 9000, 1: 1000})).sum(axis=0).tolist() == [9000, 1000]


def test_held_out_labels_are_not_learnt(spark):
    ids = spark.range(200).where(in_fold(F.col("id"), toxicity.FOLDS, toxicity.HELD_OUT)).select(F.col("id").alias("doc_id"))
    docs = ids.withColumn("text", F.lit("horrible words"))
    scores = toxicity.toxicity_scores(docs, ids.withColumn("toxic", F.lit(1))).collect()
    assert len({r.score for r in scores}) == 1 and scores[0].predicted == int(scores[0].score >= 0.5)
