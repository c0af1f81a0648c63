"""Column expressions shared by the operators.

Everything here returns a ``Column`` built from Spark's own functions, so it
stays inside whole-stage code generation; nothing calls back into Python.
"""

from kiln.functions.columns import (
    DURATION_BANDS,
    band,
    batch_key,
    calendar_columns,
    clip,
    clipped_rate,
    cross_key,
    duration_minutes,
    entity_key,
    event_flag,
    int_valued,
    json_number,
    nan_to_null,
    round_half_up,
    seasonal_columns,
    seeded_uniform,
    threshold_class,
)

__all__ = [
    "DURATION_BANDS",
    "band",
    "batch_key",
    "calendar_columns",
    "clip",
    "clipped_rate",
    "cross_key",
    "duration_minutes",
    "entity_key",
    "event_flag",
    "int_valued",
    "json_number",
    "nan_to_null",
    "round_half_up",
    "seasonal_columns",
    "seeded_uniform",
    "threshold_class",
]
