"""Column-expression helpers built from Spark's JVM-side functions.

Nothing here runs Python per row: each helper returns a ``Column`` that
Catalyst folds into whole-stage generated code.
"""

from ringledger.functions.text import clean_text, blank_to_null, collapse_spaces, strip, strip_trailing_slashes
from ringledger.functions.numbers import (
    round_half_up, parse_whole, parse_clock, parse_pair, pair_parts, pair_number, safe_ratio,
)
from ringledger.functions.dates import (
    parse_month_date, parse_event_date, parse_birth_date, parse_schedule_date,
)

__all__ = [
    "clean_text", "blank_to_null", "collapse_spaces", "strip", "strip_trailing_slashes",
    "round_half_up", "parse_whole", "parse_clock", "parse_pair", "pair_parts", "pair_number", "safe_ratio",
    "parse_month_date", "parse_event_date", "parse_birth_date",
    "parse_schedule_date",
]
