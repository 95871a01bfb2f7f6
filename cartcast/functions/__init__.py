"""Column expressions shared by the jobs: time arithmetic, ratios and profile encodings."""

from cartcast.functions.encoding import age_code, one_hot
from cartcast.functions.ratios import conversion_ratio
from cartcast.functions.time import event_day, event_hour, hours_between, ts

__all__ = ["age_code", "one_hot", "conversion_ratio", "event_day", "event_hour", "hours_between", "ts"]
