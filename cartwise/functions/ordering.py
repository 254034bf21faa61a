"""The ranking order shared by every recommender and evaluator.

Scores are compared after rounding to nine decimals, so values that differ
only by floating-point noise tie, and ties break on the smaller id.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SCORE_DECIMALS = 9


def rounded(score) -> Column:
    col = F.col(score) if isinstance(score, str) else score
    return F.round(col, SCORE_DECIMALS)


def score_order(score: str, key: str) -> list[Column]:
    """Sort expressions: rounded score descending, then key ascending."""
    return [rounded(score).desc(), F.col(key).asc()]


def outranks(score_a: Column, key_a: Column, score_b: Column, key_b: Column) -> Column:
    """True where (score_a, key_a) comes before (score_b, key_b) in score order."""
    ra, rb = F.round(score_a, SCORE_DECIMALS), F.round(score_b, SCORE_DECIMALS)
    # Rounding costs far more than comparing, and only scores this close can change places by it.
    near = 10 * 10.0 ** -SCORE_DECIMALS
    return (F.when(score_a > score_b + near, True).when(score_b > score_a + near, False)
            .otherwise((ra > rb) | ((ra == rb) & (key_a < key_b))))
