"""Records inside landed lines that cleaning and enrichment drop, but that can still be read.

Two kinds of damage can be undone: two records written on one line without a line end between them,
and ZIP texts that lost their leading zeros or gained spaces.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from taxflow.functions import is_blank, repair_zip
from taxflow.operators.clean import FIELDS, N_FIELDS, split_lines
from taxflow.operators.enrich import Directory
from taxflow.operators.lookups import lookup_join
from taxflow.sources.lines import RAW_FIELDS

# The id of the second record on a fused line follows the last field of the first without a comma.
_ENDS_IN_UUID = r"[0-9A-Fa-f]{8}(-[0-9A-Fa-f]{4}){3}-[0-9A-Fa-f]{12}\z"
_UUID_LENGTH = 36


def possible_records(lines: DataFrame, keep: tuple[str, ...]) -> DataFrame:
    """The records that lines of six fields (part 0) or two fused records (parts 1 and 2) may hold.

    A fused line has eleven fields, the sixth of which ends in a UUID; the cut lies just before it.
    Records with a blank field are left out, as are all other lines.
    """
    fields = F.col(FIELDS)
    shared = F.get(fields, F.lit(N_FIELDS - 1))
    size = F.length(shared) - _UUID_LENGTH
    first = F.concat(F.slice(fields, 1, N_FIELDS - 1), F.array(F.substring(shared, F.lit(1), size)))
    second = F.concat(F.array(F.substring(shared, size + 1, F.lit(_UUID_LENGTH))), F.slice(fields, N_FIELDS + 1, N_FIELDS - 1))

    def record(part: int, of: Column) -> Column:
        return F.struct(F.lit(part).alias("part"), of.alias("record"))

    found = (F.when(F.size(fields) == N_FIELDS, F.array(record(0, fields)))
             .when((F.size(fields) == 2 * N_FIELDS - 1) & shared.rlike(_ENDS_IN_UUID), F.array(record(1, first), record(2, second))))
    records = split_lines(lines).select(*keep, F.inline(found)).where(~F.exists("record", is_blank))
    return records.select(*keep, "part", *[F.get("record", F.lit(i)).alias(name) for i, name in enumerate(RAW_FIELDS)])


def recover_records(lines: DataFrame, directory: Directory, keep: tuple[str, ...] = ()) -> DataFrame:
    """Enriched records from lines that `clean_and_enrich` drops: `keep`, part and the enriched fields.

    One pass over the lines. Records whose ZIP the directory knows as it stands are either kept by
    enrichment (part 0) or recovered; only the others are looked up again with a repaired ZIP.
    """
    records = lookup_join(possible_records(lines, keep), directory.entries, "zip", "left", directory.broadcastable)
    known = F.col("state").isNotNull()
    rejected = records.where(~known | (F.col("part") > 0))
    repaired = rejected.withColumn("repaired_zip", F.when(~known, repair_zip("zip")))
    entries = directory.entries.select(F.col("zip").alias("repaired_zip"), F.col("city").alias("repaired_city"),
                                       F.col("state").alias("repaired_state"))
    found = lookup_join(repaired, entries, "repaired_zip", "left", directory.broadcastable)
    return found.where(known | F.col("repaired_state").isNotNull()).select(
        *keep, "part", *[F.coalesce(c, f"repaired_{c}").alias(c) for c in ("state", "city")], "tax", "year",
        F.coalesce("repaired_zip", "zip").alias("zip"), "households")
