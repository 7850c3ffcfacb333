"""Structured Streaming jobs over the message log."""

from adtally.streaming.counters import (
    counter_publisher, running_totals, start_counters, state_by_day, watermarked_totals,
)
from adtally.streaming.monitors import (
    live_devices, start_live_devices, start_zone_counts, table_keeper, zone_counts,
)
from adtally.streaming.starting import start_with_state_partitions

__all__ = [
    "counter_publisher", "running_totals", "start_counters", "state_by_day", "watermarked_totals",
    "live_devices", "start_live_devices", "start_zone_counts", "table_keeper", "zone_counts",
    "start_with_state_partitions",
]
