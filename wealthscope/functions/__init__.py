"""Column-expression builders shared by the operators.

Everything here returns a ``pyspark.sql.Column`` made of Spark's built-in
functions, so it stays inside whole-stage code generation.
"""

from wealthscope.functions.expressions import (
    in_domain,
    ladder,
    lookup,
    null_outside,
    parse_date,
    parse_decimal,
    parse_integer,
    parse_timestamp,
    percent,
    round_half_up,
    strip_spaces,
    valid_flag,
)
