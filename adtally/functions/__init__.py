"""Column expressions: payload decoding, event times and label rules."""

from adtally.functions.labels import counted, default_app, known_event, null_label
from adtally.functions.payload import decode_strings, decode_typed, is_json_object, parse_payload, payload_text
from adtally.functions.sketches import distinct_estimate
from adtally.functions.times import day_of, day_window_label, event_time, plain_time, shift_day, use_utc

__all__ = [
    "counted", "default_app", "known_event", "null_label",
    "decode_strings", "decode_typed", "is_json_object", "parse_payload", "payload_text",
    "distinct_estimate", "day_of", "day_window_label", "event_time", "plain_time", "shift_day", "use_utc",
]
