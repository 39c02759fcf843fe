"""Fingerprints against exact similarities of shingle sets, and the search against a comparison of all pairs."""

from pyspark.sql import functions as F

from taxflow.llm.fingerprints import fingerprint, likeness, similar_texts

WORDS = [f"w{i * i % 97}x{i % 13}" for i in range(400)]
#: Made-up texts: a long one, copies with small and large changes, other case and spacing, short and missing ones.
TEXTS = [" ".join(WORDS), " ".join(WORDS), " ".join(WORDS[:390]), "  ".join(WORDS).upper(), " ".join(WORDS[:200] + ["y"] * 200),
         " ".join(reversed(WORDS)), "one", "one two", "", None, " \n", "x" * 50_000, "z " * 20_000]


def shingle_set(text):
    words = ("",) * 4 + tuple((text or "").lower().split()) + ("",) * 4
    return {words[i:i + 5] for i in range(len(words) - 4)}


def similarity(a, b):
    a, b = shingle_set(a), shingle_set(b)
    return len(a & b) / len(a | b)


def test_likeness_estimates_similarity(spark):
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(TEXTS)], "doc_id int, text string, band int")
    prints = docs.select("doc_id", fingerprint(F.col("text")).alias("p"))
    pairs = prints.join(prints.select(F.col("doc_id").alias("other"), F.col("p").alias("q")), F.lit(True))
    for r in pairs.select("doc_id", "other", likeness(F.col("p"), F.col("q")).alias("near")).collect():
        exact = similarity(TEXTS[r.doc_id], TEXTS[r.other])
        assert abs(r.near - exact) < 0.2 and (exact < 1 or r.near == 1)


def test_similar_texts_match_all_pairs(spark):
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(TEXTS)] + [(0, TEXTS[0], 2)], "doc_id int, text string, band int")
    found = similar_texts(docs.where("doc_id % 2 = 0"), docs).collect()
    pairs = {(a, b) for r in found for a in r.query_ids for b in r.doc_ids}
    ids = range(len(TEXTS))
    assert pairs == {(a, b) for a in ids if a % 2 == 0 for b in ids if similarity(TEXTS[a], TEXTS[b]) >= 0.8}
    assert similar_texts(docs.where("false"), docs).count() == 0 == similar_texts(docs, docs.where("false")).count()
