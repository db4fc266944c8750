"""Column expressions shared by the operators.  All are built-in Spark SQL functions,
so they stay inside whole-stage code generation."""

from kardia.functions.hashing import seeded_hash, uniform_index
from kardia.functions.text import strip_ws, canonical_level, yes_no_label, exact_yes_no_label
from kardia.functions.numeric import safe_div, is_valid_number

__all__ = [
    "seeded_hash",
    "uniform_index",
    "strip_ws",
    "canonical_level",
    "yes_no_label",
    "exact_yes_no_label",
    "safe_div",
    "is_valid_number",
]
