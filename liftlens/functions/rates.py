"""Counting and rate expressions shared by the reports.

A zero or missing denominator always yields NULL rather than an error or
infinity, so partial groups (a study without control respondents, say)
report NULL rates.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ratio(num, den) -> Column:
    """``num / den`` as a double, NULL when ``den`` is 0 or NULL."""
    return F.try_divide(_col(num).cast("double"), _col(den).cast("double"))


def count_true(c) -> Column:
    """Rows where the boolean ``c`` is true (false and NULL not counted)."""
    return F.count_if(F.coalesce(_col(c), F.lit(False)))


def positive_rate(flag="positive_response", where=None) -> Column:
    """Share of rows with ``flag`` true among rows with a non-NULL ``flag``.

    ``where`` restricts the rows considered (for example, exposed rows only).
    NULL when no row qualifies.
    """
    f = _col(flag)
    if where is not None:
        f = F.when(where, f)
    return ratio(count_true(f), F.count(f))


def sum_when(c, where) -> Column:
    """Sum of non-NULL ``c`` over rows where ``where`` holds; NULL if none."""
    return F.sum(F.when(where, _col(c)))
