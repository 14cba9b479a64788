"""Column expressions: splits, exact conversions, 32-bit measures, guards."""

from ordermill.functions.guards import GUARD_PREFIX, apply_guard, guard, guarded, is_guard_failure
from ordermill.functions.measures import cost, cost_f32, margin, margin_f32, widen_float
from ordermill.functions.parse import convert, first_failure
from ordermill.functions.text import count_parts, has_text, only_digits, part, split_parts

__all__ = [
    "GUARD_PREFIX", "apply_guard", "guard", "guarded", "is_guard_failure",
    "cost", "cost_f32", "margin", "margin_f32", "widen_float",
    "convert", "first_failure",
    "count_parts", "has_text", "only_digits", "part", "split_parts",
]
