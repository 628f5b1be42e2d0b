"""Column expressions shared by the operators.

All of them are built-in Spark SQL expressions, so they run inside
whole-stage code generation on the executors and never call into Python.
"""

from stopwise.functions.parsing import field, line_fields, tick_from_text
from stopwise.functions.predicates import is_stop
from stopwise.functions.slots import arrival_window_start, floor_div
from stopwise.functions.factors import starting_factor

__all__ = [
    "arrival_window_start",
    "field",
    "floor_div",
    "is_stop",
    "line_fields",
    "starting_factor",
    "tick_from_text",
]
