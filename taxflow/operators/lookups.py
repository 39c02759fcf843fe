"""Joins of fact rows to small per-key tables (a directory, per-group sizes or maxima).

A lookup is measured before it is joined. Within `BROADCAST_ROW_LIMIT` rows it is broadcast and
the facts are not shuffled. Beyond it the join is salted: every lookup row is copied once per
salt value and every fact row takes one salt from a hash of its own columns, so the facts of a
hot key (one file, state or ZIP may hold a third of all rows) are spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taxflow.session import BROADCAST_ROW_LIMIT


def salt_buckets_for(facts: DataFrame) -> int:
    """Copies of a large lookup in a salted join: a third of the shuffle partitions, so that a key
    holding a third of all facts fills its tasks no more than the others do."""
    return max(2, -(-int(facts.sparkSession.conf.get("spark.sql.shuffle.partitions")) // 3))


def lookup_join(facts: DataFrame, lookup: DataFrame, keys: str | list[str], how: str,
                broadcastable: bool, salt_buckets: int | None = None) -> DataFrame:
    """Join facts to a lookup with unique keys: broadcast when allowed, else salted.

    Keys compare null-safely, so a null key finds the lookup row of the null key (per-group
    sizes keep their null groups); the result has the facts' columns and the lookup's others.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    right = lookup.select(*[F.col(k).alias(f"_lk_{k}") for k in keys],
                          *[c for c in lookup.columns if c not in keys])
    left = facts
    if not broadcastable:
        salt_buckets = salt_buckets or salt_buckets_for(facts)
        right = right.select("*", F.explode(F.sequence(F.lit(0), F.lit(salt_buckets - 1))).alias("_lk__salt"))
        fact_salt = F.pmod(F.xxhash64(*[F.col(c) for c in facts.columns]), F.lit(salt_buckets)).cast("int")
        left = facts.withColumn("_salt", fact_salt)
        keys_on = [*keys, "_salt"]
    else:
        right = F.broadcast(right)
        keys_on = keys
    cond = F.lit(True)
    for k in keys_on:
        cond = cond & left[k].eqNullSafe(right[f"_lk_{k}"])
    joined = left.join(right, cond, how)
    return joined.drop(*[f"_lk_{k}" for k in keys_on], *(["_salt"] if not broadcastable else []))


def measured_join(facts: DataFrame, lookup: DataFrame, keys: str | list[str], how: str = "inner") -> DataFrame:
    """`lookup_join` after counting the lookup's rows (one small action)."""
    return lookup_join(facts, lookup, keys, how, lookup.count() <= BROADCAST_ROW_LIMIT)


def with_group_sizes(df: DataFrame, groups: list[str], name: str = "_m") -> DataFrame:
    """Add the row count of each row's group of `groups` as column `name`."""
    sizes = df.groupBy(*groups).agg(F.count("*").alias(name))
    return measured_join(df, sizes, groups)
