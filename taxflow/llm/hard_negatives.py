"""Hard negatives: for an anchor and a positive example, rows of other labels that score nearly as high.

Both searches, for positives and for negatives, are threshold joins between anchors and all rows. A
threshold bounds how much of a vector matters: the inner product over a vector's last dimensions is
at most the product of their norms there, so dimensions whose norm alone can't reach the threshold
are left out of the inverted index. Scores are summed up dimension group by group; a pair is dropped
once its sum and the product of the remaining norms stay below the threshold, and only the pairs
left are completed. A search starts with a high threshold. Windows that it doesn't fill are searched
again with a lower one, the last of which leaves nothing out.

Anchors go to the tasks in blocks of `BLOCK_ANCHORS`, each of which passes over all rows once; rows
are never shuffled. A task returns only its best rows per window.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from taxflow.llm.common import materialise
from taxflow.llm.vectors import as_matrix, row_slices, whole_numbers
from taxflow.session import scratch_path

#: Anchors broadcast at a time; with 64 dimensions they take 8 MB.
BLOCK_ANCHORS = 16_384
#: Anchors scored at a time within a task, and dimensions per list of the inverted index.
ANCHORS_AT_ONCE, GROUP = 128, 8
#: Share of pairs left at which they are completed one by one.
FEW = 0.02

FOUND = "anchor_id long, slot int, vec_id long, score long"


def remaining_norms(vectors: np.ndarray) -> np.ndarray:
    """Norms of what is left of each vector from every dimension group on, the last being zero."""
    groups = (vectors**2).reshape(len(vectors), -1, GROUP).sum(2)
    rest = np.zeros((len(vectors), groups.shape[1] + 1))
    rest[:, :-1] = np.sqrt(groups[:, ::-1].cumsum(1)[:, ::-1]) * (1 + 1e-9)
    return rest


def pairs_above(anchors: np.ndarray, anchor_rest: np.ndarray, least: np.ndarray,
                rows: np.ndarray, row_rest: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Every (anchor, row, score) whose inner product reaches the anchor's threshold `least`."""
    lists = row_rest.shape[1] - 1
    with np.errstate(divide="ignore", invalid="ignore"):
        # A null vector scores 0 with every row: it needs all of them or none.
        reach = np.where(anchor_rest[:, 0] > 0, least / anchor_rest[:, 0], np.where(least > 0, np.inf, -np.inf))
    indexed = (row_rest[:, :-1] >= reach.min()).sum(1)
    order = np.argsort(-indexed, kind="stable")  # So that every inverted list is a run of leading rows.
    indexed, rows, row_rest = indexed[order], rows[order], row_rest[order]
    summed = np.zeros(len(rows), np.int64)
    scores = np.zeros((len(anchors), len(rows)))
    for place in range(lists):
        listed = np.searchsorted(-indexed, -place)
        part = slice(place * GROUP, (place + 1) * GROUP)
        scores[:, :listed] += anchors[:, part] @ rows[:listed, part].T
        summed[:listed] = place + 1
        if place % 2 or place == lists - 1:
            possible = scores + anchor_rest[:, summed] * row_rest[np.arange(len(rows)), summed] >= least[:, None]
            if np.count_nonzero(possible) <= FEW * possible.size:
                break
    i, j = np.nonzero(possible)
    found = scores[i, j]
    open_pairs = np.flatnonzero(summed[j] < lists)
    for start in range(0, len(open_pairs), 65_536):
        some = open_pairs[start:start + 65_536]
        unsummed = np.arange(rows.shape[1]) >= summed[j[some], None] * GROUP
        found[some] += np.einsum("ij,ij,ij->i", anchors[i[some]], rows[j[some]], unsummed)
    reached = found >= least[i]
    return i[reached], order[j[reached]], found[reached]


def best_of(found: np.ndarray, most: int) -> np.ndarray:
    """The first `most` rows (anchor, slot, vec_id, score) per anchor and slot, by score, then id."""
    found = found[np.lexsort((found["vec_id"], -found["score"], found["slot"], found["anchor"]))]
    new = np.append(True, (found["anchor"][1:] != found["anchor"][:-1]) | (found["slot"][1:] != found["slot"][:-1]))
    first = np.flatnonzero(new[:len(found)])
    return found[np.arange(len(found)) - np.repeat(first, np.diff(first, append=len(found))) < most]


_HIT = np.dtype([("anchor", np.int64), ("slot", np.int32), ("vec_id", np.int64), ("score", np.int64)])


def _search(shared, most: int, same_label: bool):
    """The task that scores its rows against a block of anchors and keeps the best of each window."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        dims, ids, labels, vectors, lows, highs = shared.value
        anchors, least = vectors[:, dims], lows.min(1)
        anchor_rest = remaining_norms(anchors)
        best = np.zeros(0, _HIT)
        for batch in row_slices(batches):
            rows = as_matrix(batch["vector"], len(dims))[:, dims]
            row_rest = remaining_norms(rows)
            row_ids, row_labels = (np.asarray(batch[c]) for c in ("vec_id", "label"))
            for start in range(0, len(anchors), ANCHORS_AT_ONCE):
                part = slice(start, start + ANCHORS_AT_ONCE)
                i, j, score = pairs_above(anchors[part], anchor_rest[part], least[part], rows, row_rest)
                i += start
                fits = ((labels[i] == row_labels[j]) == same_label) & (ids[i] != row_ids[j])
                i, j, score = i[fits], j[fits], score[fits]
                hits = [best]
                for slot in range(lows.shape[1]):
                    inside = np.flatnonzero((score >= lows[i, slot]) & (score <= highs[i, slot]))
                    hit = np.empty(len(inside), _HIT)
                    hit["anchor"], hit["slot"], hit["vec_id"], hit["score"] = i[inside], slot, row_ids[j[inside]], score[inside]
                    hits.append(hit)
                best = best_of(np.concatenate(hits), most)
        yield pa.RecordBatch.from_arrays([pa.array(ids[best["anchor"]]), *[pa.array(best[c]) for c in ("slot", "vec_id", "score")]],
                                         ["anchor_id", "slot", "vec_id", "score"])

    return run


def fill_windows(rows: DataFrame, anchors: DataFrame, windows: DataFrame, dims: np.ndarray, width: int, most: int,
                 same_label: bool) -> DataFrame:
    """The `most` best rows in each score window of each anchor: anchor_id, slot, vec_id, score, rank from 1.

    `windows` has anchor_id, slot (numbered from 0), high, the highest score, and lows, falling lowest
    scores, equally many in every window. A window that `most` rows fill is done; the others go on
    with their next lowest score, so the last one decides how far an unfilled window reaches.
    """
    spark, results = rows.sparkSession, []
    rounds, slots = windows.agg(F.coalesce(F.max(F.size("lows")), F.lit(0)), F.max("slot")).first()
    by_window = Window.partitionBy("anchor_id", "slot")
    for number in range(rounds):
        bounds = [F.max(F.when(F.col("slot") == slot, bound)).alias(f"{name}{slot}") for slot in range(slots + 1)
                  for name, bound in (("low", F.get("lows", F.lit(number))), ("high", F.col("high")))]
        asked = materialise(anchors.join(windows.groupBy("anchor_id").agg(*bounds), "anchor_id"), "asked-windows")
        blocks = -(-asked.count() // BLOCK_ANCHORS)
        if not blocks:
            break
        path = scratch_path(spark, "scored-rows")
        for block in range(blocks):
            part = asked.where(F.pmod(F.xxhash64("anchor_id"), F.lit(blocks)) == block).toArrow()
            lows, highs = (np.column_stack([part[f"{name}{slot}"].to_pandas().to_numpy(float, na_value=np.nan)
                                            for slot in range(slots + 1)]) for name in ("low", "high"))
            done = np.isnan(lows)
            lows[done], highs[done] = np.inf, -np.inf
            shared = spark.sparkContext.broadcast((
                dims, np.asarray(part["anchor_id"]), np.asarray(part["label"]),
                as_matrix(part["vector"].combine_chunks(), width), lows, highs))
            rows.mapInArrow(_search(shared, most, same_label), FOUND).write.mode("append").parquet(path)
            shared.destroy()
        rank = F.row_number().over(by_window.orderBy(F.desc("score"), "vec_id"))
        found = spark.read.schema(FOUND).parquet(path).withColumn("rank", rank).where(F.col("rank") <= most)
        if number < rounds - 1:
            full = found.where(F.col("rank") == most).select("anchor_id", "slot")
            found = found.join(full, ["anchor_id", "slot"], "left_semi")
            windows = windows.join(full, ["anchor_id", "slot"], "left_anti")
        results.append(found)
    nothing = spark.createDataFrame([], f"{FOUND}, rank int")
    return functools.reduce(DataFrame.unionByName, results, nothing)


def _usual_score(vector: Column, per_dimension: np.ndarray) -> Column:
    """Sum of a vector's components times one number each."""
    numbers = F.array(*[F.lit(float(x)) for x in per_dimension])
    return F.aggregate(F.zip_with(vector, numbers, lambda x, y: F.coalesce(x * y, F.lit(0.0))), F.lit(0.0), lambda a, b: a + b)


def hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5,
                   lowest_percent: int = 80, scale: int = 256) -> DataFrame:
    """For every anchor, its nearest rows of the same label, and for each of those the hardest negatives.

    `vectors` has vec_id, label (whole numbers) and embedding; `is_anchor` marks the anchors. Scores
    are inner products of the vectors as whole numbers (see `whole_numbers`); missing components count
    as zero. Higher scores come first, then smaller ids. An anchor's positives are its first
    `positives` other rows of the same label. A positive's negatives are the first `negatives` rows
    of other labels that score at most as high and at least `lowest_percent` percent of it; none if
    the positive scores below zero.

    Rows without id, label or vector, or with a null or non-finite component, take no part. Rows that
    repeat an id count one by one as partners, but never for an anchor of that id, which is searched
    for once. Other columns aren't read. An empty table gives no rows.
    """
    rows = materialise(vectors.select(
        F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"),
        whole_numbers(F.col("embedding"), scale).alias("vector"), F.coalesce(is_anchor, F.lit(False)).alias("is_anchor"))
        .where("vec_id IS NOT NULL AND label IS NOT NULL AND vector IS NOT NULL"), "vectors")
    count, labels = rows.agg(F.count("*"), F.approx_count_distinct("label")).first()
    sums = sorted(rows.select(F.posexplode("vector")).groupBy("pos").agg(F.sum("col"), F.sum(F.col("col") ** 2)).collect())
    width = -(-max(len(sums), 1) // GROUP) * GROUP
    squares = np.zeros(width)
    squares[:len(sums)] = [s[2] for s in sums]
    dims = np.argsort(-squares, kind="stable")  # Large components first, so that little remains early.
    mean = np.array([s[1] for s in sums]) / max(count, 1)
    spread = squares[:len(sums)] / max(count, 1) - mean**2

    anchors = rows.where("is_anchor").groupBy(F.col("vec_id").alias("anchor_id")).agg(F.min(F.struct("label", "vector")).alias("row"))
    anchors = anchors.select("anchor_id", "row.label", "row.vector")
    # A first threshold that about four times the wanted rows reach if scores are spread normally.
    share = min(0.5, 4 * positives * max(labels, 1) / max(count, 1))
    high = NormalDist().inv_cdf(1 - share)
    usual, deviation = _usual_score(F.col("vector"), mean), F.sqrt(_usual_score(F.transform("vector", lambda x: x * x), spread))
    windows = anchors.select("anchor_id", F.lit(0).alias("slot"), F.lit(float("inf")).alias("high"), F.array(
        usual + high * deviation, usual + (high - 1.5) * deviation, F.lit(float("-inf"))).alias("lows"))
    near = materialise(fill_windows(rows, anchors, windows, dims, width, positives, same_label=True), "positives").select(
        "anchor_id", (F.col("rank") - 1).alias("slot"), F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score"))

    lowest = F.ceil(F.col("positive_score") * lowest_percent / 100)
    windows = near.where("positive_score >= 0").select(
        "anchor_id", "slot", F.col("positive_score").cast("double").alias("high"),
        F.array(F.greatest(lowest, F.ceil(F.col("positive_score") * 0.95)), lowest).cast("array<double>").alias("lows"))
    hard = fill_windows(rows, anchors, windows, dims, width, negatives, same_label=False)
    return hard.join(near, ["anchor_id", "slot"]).select(
        "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
