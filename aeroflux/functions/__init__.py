"""Column expressions shared by the operators: time buckets, distances,
lookup slots, validity predicates and the JSON wire codec."""
from aeroflux.functions.slots import coordinate_slot, geocode_request
from aeroflux.functions.time import bucket_start, event_time, floor_div, time_bucket, utc_day
from aeroflux.functions.validity import all_finite, is_finite, valid_report

__all__ = [
    "all_finite", "bucket_start", "coordinate_slot", "event_time", "floor_div",
    "geocode_request", "is_finite", "time_bucket", "utc_day", "valid_report",
]
