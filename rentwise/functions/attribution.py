"""Marketing-touch attribution over slash-joined touch paths.

A path lists the touches that led to an order, earliest first, joined by '/'.
Touches are compared exactly: no trimming and no case folding, so 'VK-CPC'
is not a paid touch and a leading '/' yields an empty-text touch.

Attribution is priority-tiered: the best tier present in the path wins, and
within it the first source is the earliest touch and the last source the
latest one.  Everything here is a native Column expression, evaluated in the
JVM next to the scan.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Channel tiers, best first: paid clicks, then organic search; any other
# touch text (including '' and unknown names) falls into the last tier.
PAID_CHANNELS = ("vk-cpc", "yandex-cpc")
ORGANIC_CHANNELS = ("yandex organic", "google organic")
# A path that was never recorded counts as one direct visit.
NULL_PATH_TOUCH = "direct"


def touches(path: Column) -> Column:
    """Ordered touches of a path: NULL is ['direct'], '' is [], else split on '/'."""
    return (
        F.when(path.isNull(), F.array(F.lit(NULL_PATH_TOUCH)))
        .when(path == F.lit(""), F.array().cast("array<string>"))
        .otherwise(F.split(path, "/", -1))
    )


def touch_count(path: Column) -> Column:
    return F.size(touches(path))


def channel_tier(touch: Column) -> Column:
    """1 for paid, 2 for organic, 3 for anything else."""
    return F.when(touch.isin(*PAID_CHANNELS), F.lit(1)).when(touch.isin(*ORGANIC_CHANNELS), F.lit(2)).otherwise(F.lit(3))


def _best_touch(path: Column, latest: bool) -> Column:
    # Rank each touch by (tier, position) and keep the minimum; the latest
    # touch of the best tier is the minimum of (tier, -position).
    sign = -1 if latest else 1
    ranked = F.transform(
        touches(path),
        lambda touch, pos: F.struct(
            channel_tier(touch).alias("tier"), (pos * F.lit(sign)).alias("pos"), touch.alias("touch")
        ),
    )
    return F.array_min(ranked).getField("touch")


def first_source(path: Column) -> Column:
    """Earliest touch of the best tier present; NULL when the path has no touch."""
    return _best_touch(path, latest=False)


def last_source(path: Column) -> Column:
    """Latest touch of the best tier present; NULL when the path has no touch."""
    return _best_touch(path, latest=True)
