"""Column-level functions built from Spark's native expressions."""

from linkstat.functions.numbers import parse_number, ratio
from linkstat.functions.text import (
    blank_to_null,
    char_set,
    decode_latin1,
    jaccard_distance,
    normalize_name,
    recode_values,
    title_case,
)
from linkstat.functions.stats import normal_cdf, normal_quantile, upper_tail

__all__ = [
    "blank_to_null",
    "char_set",
    "decode_latin1",
    "jaccard_distance",
    "normal_cdf",
    "normal_quantile",
    "normalize_name",
    "parse_number",
    "ratio",
    "recode_values",
    "title_case",
    "upper_tail",
]
