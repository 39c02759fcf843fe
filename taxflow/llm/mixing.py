"""Mix a corpus so that each source supplies an exact share of its words.

Every document gets a hash-random key. Within a source, documents ordered by key are taken until
the source's budget is spent; a budget above the source's own size repeats whole epochs first.
The place of the cut comes from distributed prefix sums: words are summed per key range, the range
holding the cut is split again, and only the last small range is summed key by key. Documents are
never shuffled or sorted whole, so a source with a third of all rows costs no more than the rest.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from taxflow.llm.common import materialise, read_table

#: Weights of the sources in code point order, repeating; a null source comes last.
WEIGHTS = (5, 2, 1)
#: Words of the mix as a share of the words of the corpus.
SHARE = 1.5
#: No source is repeated beyond this many times its own words.
MOST_EPOCHS = 2
#: Bits of the key that one level of prefix sums resolves, and the number of levels.
RANGE_BITS, LEVELS = 10, 2

_WORD = r"[^\x20\x09-\x0D]++"


def word_count(text: Column) -> Column:
    """Number of runs of characters other than ASCII white space; a null text has none."""
    return F.coalesce(F.regexp_count(text, F.lit(_WORD)), F.lit(0)).cast("long")


def mixing_key(doc_id: Column, text: Column, seed: int = 0) -> Column:
    """Hash-random key of a document. Only copies that share id and text share a key."""
    return F.xxhash64(F.lit(seed), doc_id, text)


def source_targets(sizes: DataFrame, share: float, weights: tuple[int, ...], most_epochs: int) -> DataFrame:
    """Words wanted of each source, from one row per source with its `source_size`.

    Targets follow the weights. A target above `most_epochs` times its source's size stops there
    and the excess goes to the others by weight. That settles where every open source has the
    same words per unit of weight, a level found by one pass over sources ordered by the level
    at which each is exhausted.
    """
    by_name = W.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.row_number().over(by_name) - 1) % len(weights) + 1)
    everything = W.partitionBy()
    exhausted = W.orderBy("full_at", F.col("source").asc_nulls_last()).rowsBetween(W.unboundedPreceding, -1)
    open_level = (F.col("wanted") - F.coalesce(F.sum("most").over(exhausted), F.lit(0))) / (
        F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(exhausted), F.lit(0)))
    return (sizes.withColumn("weight", weight)
            .withColumn("most", most_epochs * F.col("source_size"))
            .withColumn("full_at", F.col("most") / F.col("weight"))
            .withColumn("wanted", share * F.sum("source_size").over(everything))
            .withColumn("open_level", open_level)
            # The level rises with each exhausted source left out and falls again after the last one.
            .withColumn("level", F.max(F.when(F.col("open_level") <= F.col("full_at"), F.col("open_level"))).over(everything))
            .select("source", "source_size",
                    F.least(F.col("most").cast("double"),
                            F.coalesce(F.col("weight") * F.col("level"), F.col("most"))).alias("target")))


def mixing_cuts(keyed: DataFrame, share: float = SHARE, weights: tuple[int, ...] = WEIGHTS,
                most_epochs: int = MOST_EPOCHS) -> DataFrame:
    """Per source: target, whole epochs, the key at which the last epoch stops, and words taken there.

    `keyed` has a row per document with source, key and size, and is read once per level.
    """
    sizes = keyed.groupBy("source").agg(F.sum("size").alias("source_size"))
    wanted = F.least(F.round("target").cast("long"), most_epochs * F.col("source_size"))
    epochs = F.when(F.col("source_size") > 0, F.floor(wanted / F.col("source_size"))).otherwise(0)
    cuts = (source_targets(sizes, share, weights, most_epochs)
            .withColumn("epochs", epochs)
            .select("source", "source_size", "target", "epochs",
                    (wanted - F.col("epochs") * F.col("source_size")).alias("rest"), F.lit(0).cast("long").alias("prefix")))
    cuts = materialise(cuts, "mixing-targets")
    for level in range(1, LEVELS + 2):
        # The last level goes by the whole key.
        unused = 64 - RANGE_BITS * level if level <= LEVELS else 0
        part = F.shiftrightunsigned("key", unused)
        inside = keyed.withColumn("part", part)
        if level > 1:
            outer = 64 - RANGE_BITS * (level - 1) - unused
            near = cuts.where("rest > 0").select(F.col("source").alias("near"), "prefix")
            inside = inside.join(near, F.col("source").eqNullSafe(F.col("near"))
                                 & (F.shiftrightunsigned("part", outer) == F.col("prefix"))).drop("near", "prefix")
        before = W.partitionBy("source").orderBy(_unsigned(F.col("part"))).rowsBetween(W.unboundedPreceding, -1)
        ranges = (inside.groupBy("source", "part").agg(F.sum("size").alias("words"))
                  .withColumn("before", F.coalesce(F.sum("words").over(before), F.lit(0)))
                  .select(F.col("source").alias("in_source"), "part", "words", "before"))
        reached = F.col("source").eqNullSafe(F.col("in_source")) & (F.col("before") < F.col("rest")) & (
            F.col("rest") <= F.col("before") + F.col("words"))
        cuts = cuts.join(ranges, reached, "left").select(
            "source", "source_size", "target", "epochs",
            (F.col("rest") - F.coalesce("before", F.lit(0))).alias("rest"), F.col("part").alias("prefix"))
        cuts = materialise(cuts, "mixing-cuts")
    return cuts.withColumnsRenamed({"prefix": "cut_key", "rest": "words_at_cut"})


def _unsigned(key: Column) -> Column:
    """Orders 64-bit keys as unsigned numbers, the order in which their leading bits grow."""
    return key.bitwiseXOR(F.lit(-(1 << 63)))


def _last_epoch(size: Column) -> Column:
    """Words that the unfinished last epoch takes of a document, given its source's cut."""
    before_cut = _unsigned(F.col("key")) < _unsigned(F.col("cut_key"))
    return (F.when(F.col("cut_key").isNull(), 0).when(before_cut, size)
            .when(F.col("key") == F.col("cut_key"), F.least(size, F.col("words_at_cut"))).otherwise(0)).cast("long")


def mix_sources(docs: DataFrame, **shares) -> DataFrame:
    """Words that the mix takes of each document.

    Returns doc_id, size (words), source_size, target (of its source) and taken, repeats counted.
    The taken words of a source sum to its target rounded to whole words; only copies of one row
    that lie right on the cut can take more, up to a copy each. A null source is a source of its
    own and comes last; null or blank texts have no words and take none. `docs` needs doc_id,
    text and source; its other columns are not read.
    """
    keyed = materialise(docs.select("doc_id", "source", word_count(F.col("text")).alias("size"),
                                    mixing_key(F.col("doc_id"), F.col("text")).alias("key")), "mixing-keys")
    cuts = mixing_cuts(keyed, **shares).withColumnRenamed("source", "cut_source")
    return keyed.join(cuts, F.col("source").eqNullSafe(F.col("cut_source"))).select(
        "doc_id", "size", "source_size", "target",
        (F.col("epochs") * F.col("size") + _last_epoch(F.col("size"))).alias("taken"))


def mixed_documents(docs: DataFrame, **shares) -> DataFrame:
    """The mix itself: documents with the columns of `docs`, one row per epoch that takes them.

    The document at a source's cut gives only its first words to the last epoch. Documents without
    words are left out, as no budget asks for them.
    """
    row = docs.select(F.struct("*").alias("doc"))
    sized = row.select("doc", word_count(F.col("doc.text")).alias("size"),
                       mixing_key(F.col("doc.doc_id"), F.col("doc.text")).alias("key"))
    keyed = materialise(sized.select("doc.source", "size", "key"), "mixing-keys")
    cuts = mixing_cuts(keyed, **shares)
    epoch_words = F.concat(F.array_repeat("size", F.col("epochs").cast("int")), F.array(_last_epoch(F.col("size"))))
    taken = sized.join(cuts, F.col("doc.source").eqNullSafe(F.col("source"))).select(
        "doc", "size", F.explode(epoch_words).alias("words")).where("words > 0")
    # Pieces end at the end of a word, so the first n of them are the text up to its nth word.
    pieces = F.split("doc.text", r"(?<=[^\x20\x09-\x0D])(?=[\x20\x09-\x0D])")
    text = F.when(F.col("words") < F.col("size"),
                  F.array_join(F.slice(pieces, F.lit(1), F.col("words").cast("int")), "")).otherwise(F.col("doc.text"))
    return taken.select(*[text.alias(c) if c == "text" else F.col("doc")[c].alias(c) for c in docs.columns])


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """All documents mixed at weights 5, 2, 1 to one and a half times the corpus's words."""
    return mix_sources(read_table(spark, folder, "documents"))
