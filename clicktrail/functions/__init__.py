"""Column expressions shared by the models: JSON payload access, rounding and time math.

All helpers return built-in Spark expressions, so they stay inside whole-stage codegen.
"""

from clicktrail.functions.json import json_object_entries, json_text_fields
from clicktrail.functions.numeric import percentage, round_half_even
from clicktrail.functions.timestamps import epoch_micros, millis_between

__all__ = [
    "epoch_micros",
    "json_object_entries",
    "json_text_fields",
    "millis_between",
    "percentage",
    "round_half_even",
]
