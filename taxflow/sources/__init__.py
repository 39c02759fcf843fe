"""Sources and sinks: landed line tables, text files, the ZIP directory and pools."""

from taxflow.sources.enriched import (
    households_text,
    parse_enriched,
    scan_enriched,
    typed_enriched_columns,
    with_csv_fields,
)
from taxflow.sources.lines import (
    ENRICHED_FIELDS,
    RAW_FIELDS,
    SORTED_FIELDS,
    ZIP_DIM_FIELDS,
    read_table,
    scan_lines,
    scan_value_pool,
    scan_zip_dim,
    value_pool,
    zip_dim,
)
from taxflow.sources.sinks import write_enriched, write_global_order, write_sorted, write_year_shards

__all__ = [
    "households_text", "parse_enriched", "scan_enriched", "typed_enriched_columns", "with_csv_fields",
    "ENRICHED_FIELDS", "RAW_FIELDS", "SORTED_FIELDS", "ZIP_DIM_FIELDS", "read_table", "scan_lines",
    "scan_value_pool", "scan_zip_dim", "value_pool", "zip_dim",
    "write_enriched", "write_global_order", "write_sorted", "write_year_shards",
]
