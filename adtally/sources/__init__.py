"""Readers of the message log, the archive and the published tables."""

from adtally.sources.archive import read_archive, read_archive_if_exists, read_table
from adtally.sources.log import (
    LOG_COLUMNS, from_kafka_records, kafka_options, read_log, stream_json_lines, stream_log_files, stream_log_kafka,
)

__all__ = [
    "read_archive", "read_archive_if_exists", "read_table",
    "LOG_COLUMNS", "from_kafka_records", "kafka_options", "read_log", "stream_json_lines", "stream_log_files", "stream_log_kafka",
]
