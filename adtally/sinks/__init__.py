"""Writers: keyed counter and report tables, and the day-partitioned archive."""

from adtally.sinks.archive import (
    backfill_archive, compact_table_days, folding_archive, register_archive, start_archive_stream, start_folding_archive,
)
from adtally.sinks.keyed_table import KeyedTable

__all__ = [
    "KeyedTable", "backfill_archive", "compact_table_days", "folding_archive", "register_archive",
    "start_archive_stream", "start_folding_archive",
]
