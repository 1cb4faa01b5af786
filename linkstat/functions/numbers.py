"""Number parsing and safe ratios."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number: optional sign, digits with an optional point,
# optional exponent, surrounded by optional white space.
DECIMAL_PATTERN = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"


def parse_number(c: Column | str, decimal_comma: bool = False) -> Column:
    """Parse text as a double; anything that is not a plain decimal number is null.

    With ``decimal_comma`` every ``,`` first becomes ``.``, so ``61,46`` is
    61.46 while ``1.234,56`` (two points after the swap) is null.
    """
    s = F.col(c) if isinstance(c, str) else c
    if decimal_comma:
        s = F.translate(s, ",", ".")
    core = F.regexp_replace(s, r"^\s+|\s+$", "")
    return F.when(s.rlike(DECIMAL_PATTERN), core.try_cast("double"))


def ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """``numerator / denominator`` as a double, null when the denominator is 0 or null."""
    n = F.col(numerator) if isinstance(numerator, str) else numerator
    d = F.col(denominator) if isinstance(denominator, str) else denominator
    return F.try_divide(n.cast("double"), d.cast("double"))
