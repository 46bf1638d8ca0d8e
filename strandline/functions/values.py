"""Column expressions for recoding and validating scalar values."""

import math
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# HyperLogLog sketches have 2**SKETCH_BITS registers, for a standard error of 0.8%.
SKETCH_BITS = 14
_DECIMAL_PATTERN = r"\A *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *\z"


def recode(value: Column, mapping: Mapping, default: object = None) -> Column:
    """Map values using a small dictionary, returning `default` for null and unmapped values."""
    case_expr = F.when(value.isNull(), default)
    for key, replacement in mapping.items():
        case_expr = case_expr.when(value == key, replacement)
    return case_expr.otherwise(default)


def indicator(value: Column, target: object) -> Column:
    """Return 1 if the value exactly equals `target`, otherwise 0. Never returns null."""
    return value.eqNullSafe(target).cast("int")


def parse_decimal(text: Column) -> Column:
    """Parse a decimal string as a double. Return null for any other input, such as `NA`, `nan` or `1,5`."""
    return F.when(text.rlike(_DECIMAL_PATTERN), text.try_cast("double"))


def is_finite(value: Column) -> Column:
    """Check that a double is neither infinite nor NaN. Relies on Spark ordering NaN above infinity."""
    return (value > -math.inf) & (value < math.inf)


def floor_divide(dividend: Column, divisor: Column | int) -> Column:
    """Perform exact integer division of non-negative numbers."""
    return F.call_function("div", dividend, F.lit(divisor))


def digest(value: Column) -> list[Column]:
    """Return a 128-bit fingerprint as two columns, to be shuffled in place of a large value."""
    return [F.xxhash64(F.lit(salt), value).alias(f"digest_{salt}") for salt in (1, 2)]


def content_digest(*columns: str) -> Column:
    """Aggregate a group's rows into an order-independent checksum."""
    return F.xxhash64(F.count("*"), F.sum(F.xxhash64(*columns).cast("decimal(20, 0)")))


def estimate_distinct(value: Column) -> Column:
    """Estimate the number of distinct non-null values in a group, capped at the non-null count."""
    sketch = F.hll_sketch_agg(F.when(value.isNotNull(), F.xxhash64(value)), SKETCH_BITS)
    return F.least(F.hll_sketch_estimate(sketch), F.count(value))
