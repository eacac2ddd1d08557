"""Column expressions for cleaning and encoding.

Every function returns a :class:`pyspark.sql.Column` built from Spark's own
functions, so the work stays inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The document store's missing-value marker (matched exactly, case-sensitive).
STORE_NULL_MARKER = "na"

# Text that a CSV export reads as missing: matched exactly, case-sensitive and untrimmed.
CSV_NULL_TOKENS = (
    "", "na", "NA", "N/A", "n/a", "NULL", "null", "NaN", "nan", "-NaN", "-nan",
    "None", "<NA>", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "1.#IND", "1.#QNAN",
)

# A plain decimal number: optional sign, digits with an optional fraction, optional exponent.
_DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def null_if_in(c, tokens) -> Column:
    """Null where the text equals one of ``tokens``, else the text unchanged."""
    c = _col(c)
    tokens = list(tokens)
    if len(tokens) == 1:
        return F.when(c != F.lit(tokens[0]), c)
    return F.when(~c.isin(tokens), c)


def nan_to_null(c) -> Column:
    """Null where a floating value is NaN."""
    c = _col(c)
    return F.when(~F.isnan(c), c)


def strip(c) -> Column:
    """Remove all white space around a text, tabs and line ends included."""
    return F.btrim(_col(c), F.lit(" \t\n\r\f\v"))


def parse_finite_number(c) -> Column:
    """The double a text reads as, after trimming, when it is a finite decimal.

    Text such as ``yes``, ``?``, ``nan``, ``inf`` or the empty string gives null.
    The pattern guard rejects forms Java accepts but a decimal reader does not,
    such as a trailing ``d``.
    """
    t = strip(_col(c).cast("string"))
    v = t.try_cast("double")
    return F.when(t.rlike(_DECIMAL_PATTERN) & (F.abs(v) < F.lit(float("inf"))), v)


def truncate_to_int(c) -> Column:
    """Truncate a double toward zero to an integer."""
    return _col(c).try_cast("int")


def map_codes(c, mapping: dict, default: int) -> Column:
    """Exact, case-sensitive value map; everything else, null included, gets ``default``."""
    c = _col(c)
    out = None
    for key, code in mapping.items():
        out = F.when(c == F.lit(key), F.lit(code)) if out is None else out.when(c == F.lit(key), F.lit(code))
    return out.otherwise(F.lit(default)).cast("int")


def first_year(c) -> Column:
    """The first run of four ASCII digits, as a double; null when there is none."""
    return F.regexp_substr(_col(c), F.lit("[0-9]{4}")).cast("double")


def hash_order(key, seed) -> Column:
    """Lower-case hex md5 of ``'<seed>:<key>'``: a repeatable pseudo-random order."""
    return F.md5(F.concat(F.lit(f"{seed}:"), _col(key).cast("string")))


def signed_log1p(c) -> Column:
    """sign(x) * ln(1 + |x|)."""
    c = _col(c)
    return F.signum(c) * F.log1p(F.abs(c))
