"""Feature names: a base series key, then ``$`` and the operator chain joined by ``#``.

``A`` is a base series, ``A$roll`` the series ``roll`` makes from it and
``A$roll#diff`` the result of ``diff`` applied to that.  These helpers build
and parse such names as Column expressions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The ten operators a search may chain, in their registered order.
REGISTERED_OPERATORS = [
    "roll",
    "aggregateOnChunks",
    "cidCE",
    "meanChange",
    "meanSecondDerivativeCentral",
    "absoluteSumOfChanges",
    "longestStrikeAboveMean",
    "timeReversalAsymmetryStatistic",
    "c3",
    "diff",
]

# Five further operators that can be requested by name but are never chained.
DECLARED_OPERATORS = [
    "autoCorrelation",
    "aggAutoCorrelation",
    "partialAutoCorrelation",
    "numberPeaks",
    "estimateFriedrichCoef",
]

KNOWN_OPERATORS = REGISTERED_OPERATORS + DECLARED_OPERATORS

# Registered operators whose output is one value per series.
STATISTIC_OPERATORS = REGISTERED_OPERATORS[2:9]


def feature_name(base: Column, ops: Column) -> Column:
    """``base`` alone for an empty chain, else ``base$op1#op2...``."""
    return F.when(F.size(ops) == 0, base).otherwise(F.concat(base, F.lit("$"), F.array_join(ops, "#")))


def extend_name(feature: Column, op: Column) -> Column:
    """The name of ``op`` applied to ``feature``: ``#op`` if it has a chain, else ``$op``."""
    return F.when(F.instr(feature, "$") > 0, F.concat(feature, F.lit("#"), op)).otherwise(
        F.concat(feature, F.lit("$"), op)
    )


def base_of(feature: Column) -> Column:
    """Text before the first ``$``, or the whole name."""
    return F.substring_index(feature, "$", 1)


def ops_of(feature: Column) -> Column:
    """Steps after the first ``$``, split on ``$`` and ``#``, empty pieces dropped."""
    at = F.instr(feature, "$")
    rest = F.when(at > 0, F.substr(feature, at + 1)).otherwise(F.lit(""))
    pieces = F.split(rest, r"[$#]")
    return F.filter(pieces, lambda p: p != F.lit(""))
