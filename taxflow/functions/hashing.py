"""Hash expressions: the sort job's string bucket and reproducible keyed random draws."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_TWO_32 = 1 << 32


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _unsigned_string_hash(c: str | Column) -> Column:
    """The JVM string hash read as an unsigned 32-bit number, as a bigint."""
    units = F.regexp_extract_all(F.hex(F.encode(_col(c), "UTF-16BE")), F.lit("([0-9A-F]{4})"), 1)
    return F.aggregate(
        units, F.lit(0).cast("bigint"),
        lambda h, u: (h * 31 + F.conv(u, 16, 10).cast("bigint")) % F.lit(_TWO_32))


def java_string_hash(c: str | Column) -> Column:
    """The 32-bit string hash of the JVM (h = 31h + unit over UTF-16 code units), as a signed int.

    The text is encoded as UTF-16BE and folded over its 4-hex-digit code units. The fold is a
    higher-order function, so callers hash distinct keys (a dimension or a grouped result) and
    join the result back rather than hashing every fact row.
    """
    return (((_unsigned_string_hash(c) + (1 << 31)) % _TWO_32) - (1 << 31)).cast("int")


def bucket_of(c: str | Column, buckets: int = 100) -> Column:
    """Bucket of a text key: its JVM string hash with the sign bit cleared, modulo `buckets`.

    Clearing the sign bit of the signed hash is the unsigned hash modulo 2^31.
    """
    return ((_unsigned_string_hash(c) % F.lit(1 << 31)) % buckets).cast("int")


def digest(seed: int, purpose: str, *keys: str | Column) -> Column:
    """Hex MD5 of `seed:purpose:key1:key2...`: the stable source of every random choice."""
    parts = [F.lit(str(seed)), F.lit(purpose)] + [_col(k).cast("string") for k in keys]
    return F.md5(F.concat_ws(":", *parts))


def draw(seed: int, purpose: str, *keys: str | Column) -> Column:
    """A uniform non-negative bigint below 2^60, fixed by the seed, the purpose and the keys.

    It depends only on values, never on partitioning, so reruns give the same rows.
    """
    return F.conv(F.substring(digest(seed, purpose, *keys), 1, 15), 16, 10).cast("bigint")


def draw_below(n: int | Column, seed: int, purpose: str, *keys: str | Column) -> Column:
    """A uniform integer in [0, n)."""
    n = n if isinstance(n, Column) else F.lit(n)
    return (draw(seed, purpose, *keys) % n.cast("bigint")).cast("bigint")


def draw_between(lo: int, hi: int, seed: int, purpose: str, *keys: str | Column) -> Column:
    """A uniform integer in [lo, hi], both inclusive."""
    return (F.lit(lo) + draw_below(hi - lo + 1, seed, purpose, *keys)).cast("int")


def uuid4_from(seed: int, purpose: str, *keys: str | Column) -> Column:
    """A version-4 UUID text (lower-case 8-4-4-4-12 hex) derived from a keyed digest."""
    h = F.lower(F.sha2(F.concat_ws(":", F.lit(str(seed)), F.lit(purpose),
                                   *[_col(k).cast("string") for k in keys]), 256))
    variant = F.substring(F.lit("89ab"), (F.conv(F.substring(h, 17, 1), 16, 10).cast("int") % 4) + 1, 1)
    return F.concat(
        F.substring(h, 1, 8), F.lit("-"), F.substring(h, 9, 4), F.lit("-4"), F.substring(h, 14, 3),
        F.lit("-"), variant, F.substring(h, 18, 3), F.lit("-"), F.substring(h, 21, 12))
