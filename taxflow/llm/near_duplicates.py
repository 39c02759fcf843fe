"""Groups of near-duplicate documents: MinHash bands, sequential Bayesian pruning, exact confirmation.

1. Every text becomes a set of word shingles with a MinHash signature. Equal sets form one class, so
   any number of exact copies costs one entry from here on.
2. Classes that agree on a band of the signature are candidates. Within a band's bucket each class is
   compared with one lead drawn for that bucket, so a bucket of any size gives as many pairs as it
   has members, and a large group meets many different leads.
3. A candidate pair is compared batch by batch along the signatures and dropped as soon as the
   posterior probability that it is similar enough falls below `MISS`.
4. What survives is confirmed on the full shingle sets, the most promising pair of each class first,
   and links are followed to connected groups.
5. Members of a bucket that stay apart were not all compared with each other. Each is described by
   how it differs from one central text of its surroundings. Two texts that are similar, though one of
   them isn't similar to the central text, share some of their rarest differences, so joining on
   those finds every pair still missing. Copies with changes of their own share hardly any.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from taxflow.llm.common import ASCII_LOWER, WHITE_SPACE, held_by_worker, materialise, read_table, slices
from taxflow.operators.lookups import measured_join

SHINGLE_WORDS, SIMILARITY = 5, 0.8
#: A pair at similarity 0.8 shares no band with probability (1 - 0.8**5)**32, about 3 in a million.
BANDS, BAND_ROWS = 32, 5
#: Signature values compared at a time, and the posterior probability below which a pair is dropped.
BATCH, MISS = 20, 1e-7

#: Members of a region compared with one copy of its central text.
MEMBERS_PER_COPY = 1000

SKETCH = "class long, n_shingles long, signature binary"
_DRAW = np.random.Generator(np.random.PCG64(20240229))
_FACTORS = _DRAW.integers(0, 1 << 31, BANDS * BAND_ROWS, np.uint32) * np.uint32(2) + np.uint32(1)
_SHIFTS = _DRAW.integers(0, 1 << 32, BANDS * BAND_ROWS, np.uint32)


#: A random number per byte and a factor per place in a word: a word's hash is the sum of their products.
_LETTERS = _DRAW.integers(0, 1 << 64, 256, np.uint64)
_PLACE_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_IS_SPACE = np.isin(np.arange(256), list(WHITE_SPACE))


def _mix(hashes: np.ndarray) -> np.ndarray:
    hashes = (hashes ^ (hashes >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return hashes ^ (hashes >> np.uint64(29))


class Sketcher:
    """Shingle sets and signatures of texts; holds the working memory that texts share."""

    def __init__(self, shingle_words: int):
        self._size = shingle_words
        self._places = np.full(1, _PLACE_FACTOR)
        self._hashed = np.empty((256, BANDS * BAND_ROWS), np.uint32)

    def word_hashes(self, text: str | None) -> np.ndarray:
        """64-bit hashes of the runs of characters other than ASCII white space, A-Z lower-cased."""
        data = np.frombuffer((text or "").encode().translate(ASCII_LOWER), np.uint8)
        inside = ~_IS_SPACE[data]
        edges = np.flatnonzero(np.diff(inside, prepend=False, append=False))
        if not len(edges):
            return np.zeros(0, np.uint64)
        lengths = edges[1::2] - edges[::2]
        first = np.cumsum(lengths) - lengths
        if lengths.max() > len(self._places):
            self._places = np.multiply.accumulate(np.full(2 * lengths.max(), _PLACE_FACTOR))
        place = np.arange(lengths.sum()) - np.repeat(first, lengths)
        return _mix(np.add.reduceat(_LETTERS[data[inside]] * self._places[place], first))

    def shingles(self, text: str | None) -> np.ndarray:
        """Sorted distinct 64-bit hashes of a text's shingles; a shorter text is one shingle."""
        hashes = self.word_hashes(text)
        size = min(self._size, len(hashes))
        mixed = np.zeros(len(hashes) - size + 1 if size else 0, np.uint64)
        for place in range(size):
            mixed = _mix(mixed + hashes[place:place + len(mixed)])
        mixed.sort()
        return mixed[np.append(True, mixed[1:] != mixed[:-1])] if size else mixed

    def sketch(self, text: str | None) -> tuple[int, int, bytes]:
        """Class (hash of the whole set), size of the set, and MinHash signature of 32-bit values."""
        shingles = self.shingles(text)
        values = (shingles >> np.uint64(32)).astype(np.uint32)[:, None]
        lowest = np.full(BANDS * BAND_ROWS, np.iinfo(np.uint32).max, np.uint32)
        for start in range(0, len(values), 256):  # Small enough for the processor's cache.
            part = values[start:start + 256]
            hashed = np.multiply(part, _FACTORS, out=self._hashed[:len(part)])
            hashed ^= _SHIFTS
            np.minimum(lowest, hashed.min(axis=0), out=lowest)
        return xxhash.xxh3_64_intdigest(shingles.tobytes()) - (1 << 63), len(shingles), lowest.astype("<u4").tobytes()


def sketch(text: Column, shingle_words: int) -> Column:
    @F.pandas_udf(SKETCH)
    def run(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        sketcher = held_by_worker(Sketcher, shingle_words)
        for texts in batches:
            yield pd.DataFrame([sketcher.sketch(t) for group in slices(texts) for t in group],
                               columns=["class", "n_shingles", "signature"])

    return run(text)


def _fewest_matches(similarity: float, length: int) -> list[int]:
    """Matches after each batch below which P(similarity reached | matches) < `MISS`, for a flat prior.

    The posterior after m of n matches is Beta(m + 1, n - m + 1); its upper tail at t is the
    probability of at most m successes in n + 1 draws at t.
    """
    fewest = []
    for n in range(BATCH, length + 1, BATCH):
        tail, m = 0.0, 0
        while (tail := tail + math.comb(n + 1, m) * similarity**m * (1 - similarity) ** (n + 1 - m)) < MISS:
            m += 1
        fewest.append(m)
    return fewest


def estimated_similarity(left: Column, right: Column, similarity: float) -> Column:
    """Share of equal signature values, or null once the pair is too unlikely to be similar enough."""
    fewest = _fewest_matches(similarity, BANDS * BAND_ROWS)

    @F.pandas_udf("double")
    def compare(left: pd.Series, right: pd.Series) -> pd.Series:
        a, b = (np.frombuffer(b"".join(s), "<u4").reshape(len(s), -1) for s in (left, right))
        matches, alive = np.zeros(len(a), np.int64), np.arange(len(a))
        for batch, least in enumerate(fewest):
            values = slice(batch * BATCH, (batch + 1) * BATCH)
            matches[alive] += (a[alive, values] == b[alive, values]).sum(axis=1)
            alive = alive[matches[alive] >= least]
        shares = np.full(len(a), np.nan)
        shares[alive] = matches[alive] / (BANDS * BAND_ROWS)
        return pd.Series(shares).astype("Float64")

    # Spark would run a deterministic function twice where its result is both filtered and kept, in two workers per task.
    return compare.asNondeterministic()(left, right)


def _plausible(pairs: DataFrame, classes: DataFrame, similarity: float) -> DataFrame:
    """The (a, b) pairs that their signatures do not rule out, with the share of equal values."""
    for side in "ab":
        pairs = pairs.join(classes.select(F.col("class").alias(side), F.col("signature").alias(f"signature_{side}")), side)
    share = estimated_similarity(F.col("signature_a"), F.col("signature_b"), similarity)
    return pairs.select("a", "b", share.alias("share")).where("share IS NOT NULL")


def _confirmed(pairs: DataFrame, texts: DataFrame, shingle_words: int, similarity: float) -> DataFrame:
    """The (a, b) pairs whose full shingle sets reach `similarity`. `texts` has a text per class."""
    percent = round(100 * similarity)

    @F.pandas_udf("boolean")
    def similar(left: pd.Series, right: pd.Series) -> pd.Series:
        shingles, found = held_by_worker(Sketcher, shingle_words).shingles, []
        for a, b in zip(left, right):
            x, y = shingles(a), shingles(b)
            common = len(np.intersect1d(x, y, assume_unique=True))
            found.append(100 * common >= percent * (len(x) + len(y) - common))
        return pd.Series(found)

    left, right = (texts.select(F.col("class").alias(c), F.col("text").alias(f"text_{c}")) for c in "ab")
    return pairs.select("a", "b").join(left, "a").join(right, "b").where(similar("text_a", "text_b")).select("a", "b")


def connected_groups(links: DataFrame) -> DataFrame:
    """(class, group) for every class in `links` (a, b), where group is the smallest class reachable.

    Each round points the larger neighbours of a class, then the class itself, to the smallest class
    around it. Chains get shorter by a constant factor per round, and a round costs as much as there
    are links, however large a group is. It ends when a round changes nothing.
    """
    links = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    before = None
    while True:
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).where("a <> b").distinct()
        least = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(least, "a").select(F.when(F.col("b") == F.col("low"), F.col("a")).otherwise(F.col("b")).alias("a"),
                                              F.col("low").alias("b"))
        links = materialise(small.where("a <> b").distinct(), "links")
        after = links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if after == before:
            return links.select(F.col("a").alias("class"), F.col("b").alias("group"))
        before = after


def _with_groups(pairs: DataFrame, groups: DataFrame) -> DataFrame:
    """Pairs (a, b, ...) whose classes are not in one group yet."""
    for side in "ab":
        of = groups.select(F.col("class").alias(side), F.col("group").alias(f"group_{side}"))
        pairs = pairs.join(of, side, "left").withColumn(f"group_{side}", F.coalesce(f"group_{side}", side))
    return pairs.where("group_a <> group_b").drop("group_a", "group_b")


def _linked(pairs: DataFrame, links: DataFrame, texts: DataFrame, shingle_words: int, similarity: float
            ) -> tuple[DataFrame, DataFrame]:
    """`links` (a, b) with those among `pairs` (a, b, share) that connect more, and the groups they form.

    The most promising pair of each class is confirmed first. Pairs within a group need no look then.
    """
    both = pairs.union(pairs.select("b", "a", "share"))
    best = both.groupBy("a").agg(F.max_by("b", F.struct("share", "b")).alias("b"))
    best = materialise(best.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "best")
    links = materialise(links.union(_confirmed(best, texts, shingle_words, similarity)), "confirmed")
    rest = _with_groups(pairs.join(best, ["a", "b"], "left_anti"), connected_groups(links))
    links = materialise(links.union(_confirmed(rest, texts, shingle_words, similarity)), "confirmed")
    return links, connected_groups(links)


def _regions(members: DataFrame, links: DataFrame, lengths: DataFrame) -> DataFrame:
    """(region, size, centre) for `members` (class, group, region).

    The centre is the class with most links in the region's largest group. Where no group holds a third
    of the members it is the shortest text, so that comparing all members with it stays cheap.
    """
    degrees = links.union(links.select("b", "a")).groupBy(F.col("a").alias("class")).agg(F.count("*").alias("links"))
    rows = members.join(lengths, "class").join(degrees, "class", "left")
    short = F.struct((-F.col("length")).alias("length"), "class")
    groups = rows.groupBy("region", "group").agg(F.count("*").alias("n"), F.max(short).alias("short"), F.max(
        F.struct(F.coalesce("links", F.lit(0)).alias("links"), short.alias("text"))).alias("central"))
    regions = groups.groupBy("region").agg(F.sum("n").alias("size"), F.max("short").alias("short"),
                                           F.max(F.struct("n", "central")).alias("largest"))
    centre = F.when(3 * F.col("largest.n") >= F.col("size"), F.col("largest.central.text.class")).otherwise(F.col("short.class"))
    return regions.select("region", "size", centre.alias("centre"))


def _missing_pairs(members: DataFrame, links: DataFrame, texts: DataFrame, shingle_words: int, similarity: float) -> DataFrame:
    """Pairs (a, b), a > b, of `members` (class, group, region) whose links connect all groups that belong together.

    Let D(x) be the shingles by which x differs from its region's centre c, and k = (1 - t) / (1 + t).
    Sets x and y have similarity t or more if and only if they differ in at most k (|x| + |y|)
    shingles, and they differ in |D(x)| + |D(y)| - 2 |D(x) and D(y)|. If both are similar to c, c connects
    them. Else one, say x, is far from c, and D(x) and D(y) must share at least
    (|D(x)| + |D(y)| - k (|x| + |y|)) / 2 differences. With all differences in one order, rarest first,
    as many must follow the first shared one in both. As x is far, |D(x)| > k (|x| + |c|), which bounds
    the place of that difference in D(y) without knowing x.
    """
    @F.pandas_udf("size long, centre_size long, differences array<long>")
    def compare(texts: pd.Series, centres: pd.Series) -> pd.DataFrame:
        shingles, rows, last, centre = held_by_worker(Sketcher, shingle_words).shingles, [], None, None
        for text, central in zip(texts, centres):
            if central != last:
                last, centre = central, shingles(central)
            own = shingles(text)
            rows.append((len(own), len(centre), np.setxor1d(own, centre, assume_unique=True).astype(np.int64)))
        return pd.DataFrame(rows, columns=["size", "centre_size", "differences"])

    regions = materialise(_regions(members, links, texts.select("class", F.length("text").alias("length"))), "regions")
    copies = F.ceil(F.col("size") / MEMBERS_PER_COPY)
    centres = regions.select("region", "centre", F.explode(F.sequence(F.lit(0), (copies - 1).cast("int"))).alias("copy")).join(
        texts.select(F.col("class").alias("centre"), F.col("text").alias("central")), "centre")
    placed = measured_join(members, regions.select("region", copies.alias("copies")), "region").select(
        "class", "group", "region", F.pmod("class", "copies").cast("int").alias("copy"))
    compared = placed.join(texts, "class").join(centres, ["region", "copy"]).select(
        "class", "group", "region", "centre", compare("text", "central").alias("c"))
    compared = materialise(compared.select("class", "group", "region", "centre", "c.*"), "differences")

    k = (1 - similarity) / (1 + similarity)
    count, allowed = F.size("differences"), k * (F.col("size") + F.col("centre_size")) + 1e-9
    central = compared.where((count <= allowed) & (F.col("class") != F.col("centre"))).select(
        F.greatest("class", "centre").alias("a"), F.least("class", "centre").alias("b"))

    items = compared.select("class", "region", F.explode("differences").alias("item"))
    shared = items.groupBy("region", "item").agg(F.count("*").alias("holders"))
    ranked = items.join(shared, ["region", "item"]).groupBy("class").agg(
        F.sort_array(F.collect_list(F.struct("holders", "item"))).alias("rarest"))
    ranked = compared.select("class", "group", "region", "size", "centre_size", count.alias("count"), (count > allowed).alias("far")).join(ranked, "class")
    # No partner is larger than size / t, so this many differences at most come before the first shared one.
    head = F.slice("rarest", F.lit(1), (F.col("size") * (1 / similarity - 1) + 1e-9).cast("int") + 1)
    heads = ranked.select("class", "group", "region", "size", "centre_size", "count", "far", F.posexplode(head).alias("place", "head"))
    heads = materialise(heads.where("head.holders > 1").select("*", "head.item").drop("head"), "rare-differences")
    near = heads.where(2 * F.col("place") <= F.col("count") + k * (F.col("size") - F.col("centre_size")) + 1e-9)
    left, right = (side.select("region", "item", *[F.col(c).alias(f"{c}_{s}") for c in ("class", "group", "size", "count", "place")])
                   for side, s in ((heads.where("far"), "a"), (near, "b")))
    following = F.least(F.col("count_a") - F.col("place_a"), F.col("count_b") - F.col("place_b"))
    needed = F.col("count_a") + F.col("count_b") - k * (F.col("size_a") + F.col("size_b"))
    pairs = left.join(right, ["region", "item"]).where(
        (F.col("group_a") != F.col("group_b")) & (2 * following >= needed - 1e-9)).select(
        F.greatest("class_a", "class_b").alias("a"), F.least("class_a", "class_b").alias("b"))
    return pairs.union(central).distinct()


def near_duplicate_classes(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, similarity: float = SIMILARITY
                           ) -> tuple[DataFrame, DataFrame]:
    """Sketches of all documents, in their order of reading, and the groups of linked classes.

    The sketches have doc_id, text_key, class and n_shingles. Classes linked to no other are in no group.
    """
    sketched = docs.select("doc_id", F.xxhash64("text").alias("text_key"), sketch(F.col("text"), shingle_words).alias("s"))
    sketched = materialise(sketched.select("doc_id", "text_key", "s.*"), "sketches")
    classes = materialise(sketched.where("n_shingles > 0").groupBy("class").agg(
        F.min("text_key").alias("text_key"), F.first("signature").alias("signature")), "classes")

    width = 4 * BAND_ROWS
    bands = F.array(*[F.xxhash64(F.lit(i), F.substring("signature", 1 + width * i, width)) for i in range(BANDS)])
    banded = classes.select("class", F.explode(bands).alias("band"))
    # The smallest class after mixing with the band's own hash: another member leads in every band.
    mixed = F.col("class").bitwiseXOR(F.col("band"))
    buckets = materialise(banded.groupBy("band").agg(F.min(mixed).alias("low"), F.count("*").alias("members")).where("members > 1")
                          .select("band", "members", F.col("low").bitwiseXOR(F.col("band")).alias("lead")), "buckets")
    filled = materialise(banded.join(buckets, "band"), "bands")
    pairs = filled.where("class <> lead").select(F.greatest("class", "lead").alias("a"), F.least("class", "lead").alias("b")).distinct()
    pairs = materialise(_plausible(pairs, classes, similarity), "candidates")

    concerned = filled.select("class").distinct().join(classes, "class").select("class", "text_key")
    texts = docs.select("text", F.xxhash64("text").alias("text_key")).join(concerned, "text_key").groupBy("class").agg(
        F.first("text").alias("text"))
    texts = materialise(texts, "texts")

    links, groups = _linked(pairs, pairs.select("a", "b").limit(0), texts, shingle_words, similarity)

    grouped = filled.where("members > 2").join(groups, "class", "left").withColumn("group", F.coalesce("group", "class"))
    apart = grouped.groupBy("band").agg(F.min("group").alias("low"), F.max("group").alias("high")).where("low <> high")
    members = materialise(grouped.join(apart, "band").select("class", "group", "low").distinct(), "apart")
    regions = connected_groups(members.select(F.col("group").alias("a"), F.col("low").alias("b")).distinct())
    regions = regions.select(F.col("group").alias("region"), F.col("class").alias("group"))
    members = members.select("class", "group").distinct().join(regions, "group", "left").withColumn("region", F.coalesce("region", "group"))
    members = materialise(members, "regional")
    missing = _missing_pairs(members, links, texts, shingle_words, similarity).join(pairs.select("a", "b"), ["a", "b"], "left_anti")
    missing = materialise(_plausible(missing, classes, similarity), "missing")
    if not missing.isEmpty():
        _, groups = _linked(missing, links, texts, shingle_words, similarity)
    return sketched, groups


def near_duplicate_report(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, similarity: float = SIMILARITY) -> DataFrame:
    """Per document: size of its shingle set, smallest doc_id of its group, and whether it stays.

    Texts are linked when their sets' Jaccard similarity reaches `similarity` (compared in whole
    percent). Texts without words are linked with nothing. A document without an id takes part in
    its group but never leads it unless no member has an id; such rows have a null component_id and
    stay. Rows that repeat an id all stay if that id leads the group. Two different sets are taken
    for equal with a chance of one in 2**64 per pair.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    sketched, groups = near_duplicate_classes(docs, shingle_words, similarity)
    member = sketched.join(groups, "class", "left").withColumn("group", F.coalesce("group", "class"))
    member = materialise(member.select("doc_id", "n_shingles", "group"), "members")
    leads = member.where("n_shingles > 0").groupBy("group").agg(F.min("doc_id").alias("first"), F.count("*").alias("size")).where("size > 1")
    component = F.coalesce("first", "doc_id")
    return member.join(leads, (member["group"] == leads["group"]) & (F.col("n_shingles") > 0), "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), F.col("doc_id").eqNullSafe(component).alias("kept"))


def without_near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, similarity: float = SIMILARITY) -> DataFrame:
    """Documents of `docs`, all columns kept, with one row left of each group of near duplicates.

    The row with the smallest doc_id stays, or with the smallest hash of its text among equal ids; of
    rows equal in both, one stays. Texts without words are all kept.
    """
    row = docs.select(F.struct("*").alias("doc"), F.monotonically_increasing_id().alias("row"))
    rows = materialise(row, "rows")
    numbered = rows.select(F.col("row").alias("doc_id"), F.col("doc.text").alias("text"))
    sketched, groups = near_duplicate_classes(numbered, shingle_words, similarity)
    ids = rows.select("row", F.col("doc.doc_id").alias("id"), F.xxhash64("doc.text").alias("text_key"))
    member = sketched.where("n_shingles > 0").select(F.col("doc_id").alias("row"), "class").join(groups, "class", "left").join(ids, "row")
    order = F.struct(F.col("id").isNull(), "id", "text_key", "row")
    first = member.groupBy(F.coalesce("group", "class").alias("group")).agg(F.min(order).alias("first"), F.count("*").alias("size"))
    dropped = member.withColumn("group", F.coalesce("group", "class")).join(first.where("size > 1"), "group").where(
        F.col("row") != F.col("first.row")).select("row")
    return rows.join(dropped, "row", "left_anti").select(*[F.col("doc")[c].alias(c) for c in docs.columns])


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Near duplicates among all documents by pairs of neighbouring words."""
    return near_duplicate_report(read_table(spark, folder, "documents"), shingle_words=2)
