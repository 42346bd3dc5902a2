"""Column expressions shared by the operators."""

from .numeric import half_up_percent, safe_ratio, zero_filled
from .timefn import (ceil_div, floor_div, hop, hop_starts, iso_seconds, normalize_timestamps, parse_iso_utc,
                     shift_seconds, tumble, utc_day, window_floor)
from .draws import fault_draw, fault_hash

__all__ = [
    "ceil_div", "fault_draw", "fault_hash", "floor_div", "half_up_percent", "hop", "hop_starts", "iso_seconds",
    "normalize_timestamps", "parse_iso_utc", "safe_ratio", "shift_seconds", "tumble", "utc_day", "window_floor",
    "zero_filled",
]
