"""Toxic texts by weak supervision: many simple voters, a model of their accuracies, a linear classifier.

Word beginnings that labelled toxic texts share form a lexicon. Voters are parts of that lexicon and
patterns over it, such as several different terms in one text. A generative label model estimates from
the votes on all training texts how often each voter is right and how far voters repeat each other,
and gives every text a probability. A logistic classifier over single terms learns those.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from taxflow.llm.common import in_fold, materialise, probability, read_table, sample_rows, slices

TOXIC_SCORE = 0.5
FOLDS, HELD_OUT = 5, 0
#: Labelled texts to learn from, per class.
LABELLED_TEXTS = 3000
TERMS, TERM_LENGTHS = 240, (4, 5, 6, 8)
#: A term belongs in the lexicon if it is this much likelier in toxic texts and that can't be chance:
#: the log-likelihood ratio against the classes' overall shares rules out one case in ten thousand.
LEAST_RATIO, LEAST_EVIDENCE = 8.0, 9.5
LEXICON_VOTERS = 12


def _terms(text: Column) -> Column:
    """Distinct beginnings of the words of a text, in lower case."""
    words = F.array_distinct(F.split(F.lower(text), r"[^\p{L}]+"))

    def beginnings(length: int) -> Column:
        return F.transform(F.filter(words, lambda w: F.length(w) >= length), lambda w: F.substring(w, 1, length))

    return F.array_distinct(F.concat(*map(beginnings, TERM_LENGTHS)))


def toxic_lexicon(labelled: DataFrame) -> list[str]:
    """Up to `TERMS` word beginnings most telling of toxic texts, from rows of text and label."""
    totals = {r.label: r["count"] for r in labelled.groupBy("label").count().collect()}
    toxic, clean = totals.get(1, 0), totals.get(0, 0)
    counted = labelled.select("label", F.explode(_terms(F.col("text"))).alias("term")).groupBy("term").agg(
        F.sum("label").alias("toxic"), F.count("*").alias("texts"))
    share = (toxic + 1) / (toxic + clean + 2)
    hit, missed = F.col("toxic"), F.col("texts") - F.col("toxic")
    evidence = hit * F.log(hit / F.col("texts") / share) + F.when(missed > 0, missed * F.log(missed / F.col("texts") / (1 - share))).otherwise(0)
    ratio = (hit / max(toxic, 1)) / ((missed + 0.5) / (clean + 1))
    best = counted.where("toxic > 0").withColumn("evidence", evidence).where((ratio >= LEAST_RATIO) & (F.col("evidence") >= LEAST_EVIDENCE))
    return [r.term for r in best.orderBy(F.col("evidence").desc(), "term").limit(TERMS).collect()]


@functools.lru_cache(maxsize=2)
def _automaton(terms: tuple[str, ...]) -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for number, term in enumerate(terms):
        automaton.add_word(term, number)
    if terms:
        automaton.make_automaton()
    return automaton


def lexicon_hits(text: Column, terms: list[str]) -> Column:
    """Numbers of the terms that begin a word of each text, ascending (null text: none)."""
    terms = tuple(terms)

    @F.pandas_udf("array<int>")
    def find(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        automaton = _automaton(terms)
        for texts in batches:
            found = []
            for text in (t.lower() for group in slices(texts) for t in group):
                hits = set()
                for last, number in automaton.iter(text) if terms else ():
                    start = last - len(terms[number]) + 1
                    if not start or not text[start - 1].isalpha():
                        hits.add(number)
                found.append(sorted(hits))
            yield pd.Series(found)

    return find(text)


def _votes(hits: Column) -> Column:
    """The voters' votes as bits: each part of the lexicon, then two, three and five different terms."""
    parts = F.aggregate(hits, F.lit(0), lambda bits, n: bits.bitwiseOR(F.element_at(
        F.array(*[F.lit(1 << p) for p in range(LEXICON_VOTERS)]), n % LEXICON_VOTERS + 1)))
    patterns = sum((F.size(hits) >= least).cast("int") * (1 << LEXICON_VOTERS + i) for i, least in enumerate((2, 3, 5)))
    return parts + patterns


def label_model(votes: np.ndarray, counts: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Probability of the toxic class for each distinct row of 0/1 `votes` that `counts` texts cast.

    `known` has the labelled clean and toxic texts per row; it starts and anchors the estimate. Each
    round estimates every voter's rates of voting in both classes, and its correlation with the other
    voters within a class, by which its say is discounted; then it renews the probabilities.
    """
    labelled = known.sum(axis=1)
    total = counts + labelled
    prior = (known[:, 1].sum() + 1) / (labelled.sum() + 2)
    posterior = (known[:, 1] + prior) / (labelled + 1)
    for _ in range(30):
        log_odds, say = np.log(prior / (1 - prior)), np.zeros(votes.shape[1])
        rates = []
        for share in (1 - posterior, posterior):
            weight = total * share
            rate = (weight @ votes + 0.5) / (weight.sum() + 1)
            apart = (votes - rate) * np.sqrt(weight)[:, None]
            spread = np.sqrt((apart**2).sum(axis=0)) + 1e-9
            correlation = np.clip(apart.T @ apart / np.outer(spread, spread), 0, 1)
            np.fill_diagonal(correlation, 0)
            say += 0.5 / (1 + correlation.sum(axis=1))
            rates.append(rate)
        clean, toxic = rates
        evidence = votes * np.log(toxic / clean) + (1 - votes) * np.log((1 - toxic) / (1 - clean))
        model = 1 / (1 + np.exp(-np.clip(log_odds + evidence @ say, -30, 30)))
        renewed = (known[:, 1] + model * (counts + 1)) / (total + 1)
        if np.abs(renewed - posterior).max(initial=0) < 1e-6:
            break
        posterior = renewed
    return posterior


def counted_hits(training: DataFrame, labelled: DataFrame, terms: list[str]) -> DataFrame:
    """Each distinct set of terms with its votes and the training, clean and toxic texts that have it."""
    voted = training.select(F.lit(None).cast("int").alias("label"), "text").union(labelled.select("label", "text"))
    return voted.select("label", lexicon_hits(F.col("text"), terms).alias("hits")).groupBy("hits").agg(
        F.count_if(F.col("label").isNull()).alias("texts"), F.count_if(F.col("label") == 0).alias("clean"),
        F.count_if(F.col("label") == 1).alias("toxic")).withColumn("votes", _votes(F.col("hits")))


def class_weights(known: np.ndarray, totals: dict[int, int]) -> np.ndarray:
    """Labelled clean and toxic texts that each one in `known` stands for, so that the prior is that of all labels."""
    return np.array([totals.get(label, 0) / max(1, sampled) for label, sampled in enumerate(known.sum(axis=0))])


def fit_terms(rows: DataFrame, terms: int) -> list[float]:
    """Weights of the terms and a constant, last, of a ridge-regularised logistic regression.

    `rows` has sets of terms (hits), their probability (posterior) and weight. Spark sums over all of
    them, so their number is not limited.
    """
    total = rows.agg(F.sum("weight")).first()[0]
    if not total or not terms:
        share = rows.agg(F.sum(F.col("posterior") * F.col("weight"))).first()[0] / total if total else 0.5
        return [*[0.0] * terms, float(np.log(share / (1 - share)))]
    present = F.transform(F.sequence(F.lit(0), F.lit(terms - 1)), lambda n: F.array_contains("hits", n).cast("double"))
    # A probability is a toxic and a clean example that share the weight.
    sides = F.explode(F.array(F.struct(F.lit(1.0).alias("label"), F.col("posterior").alias("part")),
                              F.struct(F.lit(0.0).alias("label"), (1 - F.col("posterior")).alias("part"))))
    examples = rows.select(array_to_vector(present).alias("features"), "weight", sides.alias("side")).select(
        "features", "side.label", (F.col("weight") * F.col("side.part")).alias("weight"))
    fitted = LogisticRegression(weightCol="weight", regParam=1 / total, standardization=False, tol=1e-7).fit(examples)
    return [*map(float, fitted.coefficients), float(fitted.intercept)]


def train_toxicity_score(docs: DataFrame, labels: DataFrame):
    """A function from a text column to a score column, learnt from `labels` (doc_id, toxic).

    Held-out rows and rows without id or label are not used. Without toxic examples there is no
    lexicon and every text gets the same low score.
    """
    usable = labels.select("doc_id", F.col("toxic").alias("label")).where(
        "doc_id IS NOT NULL AND label IN (0, 1)").where(~in_fold(F.col("doc_id"), FOLDS, HELD_OUT)).distinct()
    totals = {r.label: r["count"] for r in usable.groupBy("label").count().collect()}
    chosen = sample_rows(usable.where("label = 1"), LABELLED_TEXTS, "doc_id").union(
        sample_rows(usable.where("label = 0"), LABELLED_TEXTS, "doc_id"))
    training = docs.select("doc_id", "text").where(~in_fold(F.col("doc_id"), FOLDS, HELD_OUT))
    labelled = materialise(training.join(F.broadcast(chosen), "doc_id").select("doc_id", "text", "label"), "labelled")
    terms = toxic_lexicon(labelled)

    hits = materialise(counted_hits(training, labelled, terms), "votes")
    table = hits.groupBy("votes").agg(*[F.sum(c).alias(c) for c in ("texts", "clean", "toxic")]).orderBy("votes").toPandas()
    voters = LEXICON_VOTERS + 3
    votes = (table["votes"].to_numpy(np.int64)[:, None] >> np.arange(voters) & 1).astype(float)
    known = table[["clean", "toxic"]].to_numpy(float)
    scale = class_weights(known, totals)
    table["posterior"] = label_model(votes, table["texts"].to_numpy(float), known * scale)

    posterior = docs.sparkSession.createDataFrame(list(zip(table["votes"].tolist(), table["posterior"].tolist())), "votes int, posterior double")
    weight = F.col("texts") + F.col("clean") * float(scale[0]) + F.col("toxic") * float(scale[1])
    *weights, constant = fit_terms(hits.join(F.broadcast(posterior), "votes").select("hits", "posterior", weight.alias("weight")), len(terms))
    weight_of = F.array(*map(F.lit, [*weights, 0.0]))

    def score(text: Column) -> Column:
        return probability(F.aggregate(lexicon_hits(text, terms), F.lit(constant), lambda s, n: s + F.get(weight_of, n)))

    return score


def toxicity_scores(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Per document: whether it was held out of learning, its score from 0 to 1, and 1 for scores of 0.5 or more.

    Every row of `docs` gives one row; a null text counts as empty and scores as a text without terms.
    """
    score = train_toxicity_score(docs, labels)
    return docs.select("doc_id", in_fold(F.col("doc_id"), FOLDS, HELD_OUT).alias("held_out"), score(F.col("text")).alias("score")).select(
        "*", (F.col("score") >= TOXIC_SCORE).cast("int").alias("predicted"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of all documents, learnt from the labelled ones."""
    return toxicity_scores(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))
