"""Tokens, personal data, benchmark passages and quality rules against plain re-computations on odd texts."""

import hashlib
import re
import zlib
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from taxflow.llm import decontamination, perplexity, personal_data, token_counts, token_files
from taxflow.llm.common import tokenizer_file

# Made-up texts: empty, null, white space only, repeated, very long, and with special strings.
TEXTS = [None, "", " ", "  \n\t ", "a", "The cat  sat\non the mat. ", "É日本語 😀 <|endoftext|> </s>", "x" * 70_000,
         "word " * 30_000, "\x00\r\n x", "▁a ▁", "one two three four five six seven eight nine ten", None, "a"]
SCHEMA = "doc_id long, text string, n_tokens string, score int"


@pytest.fixture
def docs(spark):
    """Documents with an id that repeats, one without, and columns named like results."""
    ids = [*range(len(TEXTS) - 2), None, 4]
    return spark.createDataFrame([(i, t, "own", 1) for i, t in zip(ids, TEXTS)], SCHEMA)


@pytest.fixture
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)


def test_token_counts_match_the_library(docs, no_docs):
    path = tokenizer_file("piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    rows = token_counts.token_counts(docs, path, limit=100).collect()
    assert len(rows) == len(TEXTS) and token_counts.token_counts(no_docs, path).count() == 0
    expected = Counter((len((t or "").encode()), len(library.encode(t or ""))) for t in TEXTS)
    assert Counter((r.n_bytes, r.n_tokens) for r in rows) == expected
    assert all(r.over_limit == (r.n_tokens > 100) for r in rows)


def test_every_prefix_and_budget(spark):
    path = tokenizer_file("piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    text = "Then thing  é日\n</s> antidisestablishmentarianism 12.50"
    counts = [len(library.encode(text[:n])) for n in range(len(text) + 1)]
    table = spark.createDataFrame([(text,)], "text string").select(token_counts.prefix_token_steps(F.col("text"), path).alias("t"))
    numbered = table.select("t.steps", F.explode(F.sequence(F.lit(0), F.lit(len(text)))).alias("n"))
    found = numbered.withColumn("n", F.col("n").cast("long")).select(
        "n", token_counts.tokens_of_prefix("steps", "n").alias("count"), token_counts.prefix_within_budget("steps", "n").alias("fits"))
    for row in found.collect():
        assert row["count"] == counts[row.n]
        assert row.fits == max(n for n, c in enumerate(counts) if c <= row.n)


def test_token_files_round_trip(spark, docs, no_docs, tmp_dir):
    path = tokenizer_file("byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    token_files.write_token_files(docs, f"{tmp_dir}/files", path)
    rows = token_files.read_token_files(spark, f"{tmp_dir}/files").orderBy("start").collect()
    ids = [np.frombuffer(r.ids, f"<u{r.id_bytes}").tolist() for r in rows]
    assert Counter(map(tuple, ids)) == Counter((*library.encode(t or "", add_special_tokens=False).ids, 0) for t in TEXTS)
    assert [r.start for r in rows] == np.cumsum([0, *map(len, ids)])[:-1].tolist()
    known = [r.doc_id for r in rows if r.doc_id is not None]
    assert rows[0].doc_id is None and known == sorted(known)
    few = token_files.read_token_files(spark, f"{tmp_dir}/files", doc_ids=[5, 4]).collect()
    assert Counter(r.doc_id for r in few) == {4: 2, 5: 1}
    assert {(r.doc_id, r.start) for r in few} <= {(r.doc_id, r.start) for r in rows}
    assert token_files.token_file_summary(no_docs, path).count() == 0
    checks = {r.ids_crc32 for r in token_files.token_file_summary(docs, path).collect()}
    assert checks == {zlib.crc32(np.array(i, "<u4").tobytes()) for i in ids}


# Made-up personal data for the test; none of it belongs to anyone.
PERSONAL = "mail a.b@x.org, +1 (234) 555-0100; 4111 1111 1111 1111 at 10.0.0.255 not 10.0.0.256 token = \"ab12cd34ef56\""


def test_personal_data_spans(spark):
    docs = spark.createDataFrame([(1, PERSONAL), (2, None), (3, "é" + PERSONAL)], "doc_id int, text string")
    one, empty, shifted = personal_data.personal_data_report(docs).orderBy("doc_id").collect()
    assert (one.n_email, one.n_ip, one.n_card, one.n_phone) == (1, 1, 1, 1)
    spans = [s.split(":") for s in one.spans.split(",")]
    assert [PERSONAL[int(a):int(b)] for _, a, b in spans] == [
        "a.b@x.org", "+1 (234) 555-0100", "4111 1111 1111 1111", "10.0.0.255", "ab12cd34ef56"]
    basic = ",".join(s for s in one.spans.split(",") if not s.startswith("account"))
    assert one.base_sha256 == hashlib.sha256(basic.encode()).hexdigest()
    assert (empty.spans, empty.base_sha256) == ("", hashlib.sha256(b"").hexdigest())
    assert shifted.spans.startswith("email:6:")


def test_benchmark_passages(spark, docs, no_docs):
    items = spark.createDataFrame([(7, "Five SIX, seven"), (8, None), (9, ""), (None, "cat sat"), (7, "Five SIX, seven"),
                                   (10, "one two three four five six seven eight nine ten eleven")], "item_id int, text string")
    found = {r.doc_id: r for r in decontamination.contamination_report(docs, items).collect() if r.contaminated}
    assert set(found) == {5, 11}
    assert (found[5].n_hit, found[5].n_items) == (2, 0)
    assert (found[11].n_words, found[11].n_hit, found[11].n_items) == (10, 10, 2)
    assert found[11].items_sha256 == hashlib.sha256(b"10,7").hexdigest()
    assert [tuple(s) for s in found[5].spans] == [(4, 12)]
    assert decontamination.without_benchmark(docs, items).columns == docs.columns
    assert decontamination.without_benchmark(docs, items).count() == len(TEXTS) - 2
    assert decontamination.contamination_report(docs, items.limit(0)).where("contaminated").count() == 0
    assert decontamination.contamination_report(no_docs, items).count() == 0


def test_large_benchmarks_take_several_passes(spark, monkeypatch):
    items = spark.createDataFrame([(n, f"item{n} has words{n}") for n in range(20)], "item_id int, text string")
    docs = spark.createDataFrame([(1, "so item3 has words3 item17 has words17")], "doc_id int, text string")
    monkeypatch.setattr(decontamination, "AUTOMATON_TEXT_BYTES", 100)
    row = decontamination.contamination_report(docs, items).first()
    assert (row.n_hit, row.n_items) == (6, 2)


def _counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    windows = Counter(tuple(words[i:i + 5]) for i in range(len(words) - 4))
    repeated = {i + k for i in range(len(words) - 4) if windows[tuple(words[i:i + 5])] > 1 for k in range(5)}
    return len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text or ""), len(lines) - len(set(lines)), len(repeated)


def test_quality_rules_and_perplexity_bands(spark, no_docs):
    rng = np.random.default_rng(1)
    words = [a + b for a in ("river", "stone", "garden", "window", "morning") for b in ("", "side", "er", "ing", "ward", "ly")]
    texts = [" ".join(rng.choice(words, 80)) for _ in range(200)] + TEXTS
    texts += [" ".join("".join(map(chr, rng.integers(33, 126, 9))) for _ in range(60)), "a b c d e f g\na b c d e f g\n" * 2]
    docs = spark.createDataFrame([(i, t, "en" if i % 3 else None) for i, t in enumerate(texts)], "doc_id int, text string, lang string")
    rows = {r.doc_id: r for r in perplexity.quality_rules(docs).collect()}
    for i, text in enumerate(texts):
        r = rows[i]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == _counts(text)
        assert not (r.base_failed and r.kept)
    assert all(rows[i].kept for i in range(200))
    assert not rows[len(texts) - 2].kept and not rows[len(texts) - 2].base_failed
    assert perplexity.quality_rules(no_docs.withColumn("lang", F.lit("en"))).count() == 0


def test_surprise_is_the_same_in_parts(spark, monkeypatch):
    texts = [*TEXTS[:6], "the cat ran", "the rat sat"]
    docs = spark.createDataFrame([(i, t, "en") for i, t in enumerate(texts)], "doc_id int, text string, lang string")
    whole = {r.doc_id: r.surprise for r in perplexity.quality_rules(docs).collect()}
    monkeypatch.setattr(perplexity, "PART_NGRAMS", 15)
    parts = {r.doc_id: r.surprise for r in perplexity.quality_rules(docs).collect()}
    assert parts == pytest.approx(whole) and len(parts) == len(texts) and whole[5] > 0


def test_rare_ngrams_stay_in_a_large_model(spark):
    common, rare = "the cat sat on the mat and the rat ran ", "jazzy quokkas vex dwarf"
    model = perplexity.train_ngram_model(spark.createDataFrame([(common * 80_000,), (rare,)], "text string"))
    data = [f" {text.strip()} ".encode() for text in (common, rare)]
    for order in (perplexity.ORDER, 1):
        expected = {int.from_bytes(d[i:i + order], "big") for d in data for i in range(perplexity.ORDER - order, len(d) - order + 1)}
        assert expected <= {r.key for r in model[order - 1].collect()}


def test_nonsense_does_not_predict_itself(spark):
    rng = np.random.default_rng(2)
    words = [a + b for a in ("river", "stone", "garden", "window", "morning") for b in ("", "side", "er", "ing", "ward", "ly")]
    texts = [" ".join(rng.choice(words, 80)) for _ in range(300)]
    # Made-up nonsense: the letters of a normal text in random order.
    texts += ["".join(rng.permutation(list(t))) for t in texts[:3]]
    docs = spark.createDataFrame([(i, t, "en") for i, t in enumerate(texts)], "doc_id int, text string, lang string")
    rows = {r.doc_id: r.surprise for r in perplexity.quality_rules(docs).collect()}
    assert min(rows[i] for i in range(300, 303)) > 2 * max(rows[i] for i in range(300))


def test_ngram_probabilities_sum_to_one(spark):
    orders = perplexity.train_ngram_model(spark.createDataFrame([("the cat sat on the mat and the rat ran",), (None,)], "text string"))
    rows = [{r.key: r for r in table.collect()} for table in orders]
    left = [{key >> 8: r.left for key, r in table.items()} for table in rows]

    def probability(key, order):
        if not order:
            return 1 / 256
        if key in rows[order - 1]:
            return rows[order - 1][key].probability
        return left[order - 1].get(key >> 8, 1) * probability(key & (1 << 8 * (order - 1)) - 1, order - 1)

    for context in (b" the", b"the ", b"qqqq"):
        first = int.from_bytes(context, "big") << 8
        assert sum(probability(first + byte, perplexity.ORDER) for byte in range(256)) == pytest.approx(1, abs=1e-6)
