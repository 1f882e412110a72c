"""Author reach: follower ratio and the four popularity classes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

VERIFIED_CELEBRITY = "Verified Celebrity"
POTENTIAL_CELEBRITY = "Potential Celebrity"
CONVERSATIONALIST = "Conversationalist"
SPAMMER_NORMAL = "Spammer/Normal"

POPULARITY_CLASSES = [VERIFIED_CELEBRITY, POTENTIAL_CELEBRITY, CONVERSATIONALIST, SPAMMER_NORMAL]


def follower_ratio(followers: Column, friends: Column) -> Column:
    """followers / friends rounded half to even; 0 when undefined.

    ``bround`` is half-to-even (0.5 -> 0, 1.5 -> 2); a null count or zero
    friends gives 0.
    """
    return F.coalesce(F.bround(F.try_divide(followers.cast("double"), friends.cast("double")), 0),
                      F.lit(0.0))


def popularity_class(ratio: Column, verified: Column) -> Column:
    """Class decided on the rounded ratio and the verified flag.

    A ratio above 1 needs a definite flag to count as a celebrity; with the
    flag unknown the author falls through to 'Spammer/Normal'.
    """
    return (F.when((ratio > 1) & (verified == F.lit(True)), F.lit(VERIFIED_CELEBRITY))
            .when((ratio > 1) & (verified == F.lit(False)), F.lit(POTENTIAL_CELEBRITY))
            .when(ratio == 1, F.lit(CONVERSATIONALIST))
            .otherwise(F.lit(SPAMMER_NORMAL)))
