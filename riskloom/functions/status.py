"""Repayment status codes.

STATUS is text: ``0`` 1-29 days overdue, ``1`` 30-59, ``2`` 60-89, ``3`` 90-119,
``4`` 120-149, ``5`` over 150 or written off, ``C`` paid off that month and
``X`` no loan that month.  Codes compare exactly: ``' 2'``, ``'c'`` or null are
not risky.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Codes that mean 60 or more days overdue.
RISKY_CODES = ["2", "3", "4", "5"]

# Known codes from most to least severe.
SEVERITY_ORDER = ["5", "4", "3", "2", "1", "0", "C", "X"]


def is_risky(status: Column | str) -> Column:
    """1 when the status is exactly a 60+ days overdue code, else 0 (null too)."""
    status = F.col(status) if isinstance(status, str) else status
    return F.when(status.isin(RISKY_CODES), 1).otherwise(0)


def severity(status: Column | str) -> Column:
    """Rank of a known code, larger is more severe; null for other codes."""
    status = F.col(status) if isinstance(status, str) else status
    expr = None
    n = len(SEVERITY_ORDER)
    for i, code in enumerate(SEVERITY_ORDER):
        expr = (F.when(status == code, n - i) if expr is None else expr.when(status == code, n - i))
    return expr


def code_of_severity(rank: Column) -> Column:
    """Inverse of ``severity``."""
    n = len(SEVERITY_ORDER)
    expr = None
    for i, code in enumerate(SEVERITY_ORDER):
        expr = (F.when(rank == n - i, code) if expr is None else expr.when(rank == n - i, code))
    return expr


# What each code means, as the app's history table words it.
OVERDUE_TEXT = {
    "0": "1-29 days past due", "1": "30-59 days past due", "2": "60-89 days past due", "3": "90-119 days past due",
    "4": "120-149 days past due", "5": "written off", "C": "paid off", "X": "no loan",
}


def overdue_text(status: Column | str) -> Column:
    """The description of a known code; null for other codes."""
    status = F.col(status) if isinstance(status, str) else status
    return F.create_map(*[F.lit(x) for pair in OVERDUE_TEXT.items() for x in pair])[status]
