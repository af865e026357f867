"""Heavy hitter detection with memory usage independent of key cardinality."""

import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, inline, lit, struct

from eventpulse.operators.summaries import frequent_items, summarize, value_count
from eventpulse.stats.windows import ACTOR, KEY_COLUMNS, REPO


def find_heavy_hitters(events: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Find every repo and actor with at least `min_share` of its kind's rows, in a single scan.

    Each task builds a frequent-items sketch, and only the sketches are merged. With k counters,
    the error is less than 3.5 / k of the rows; k is chosen to keep this below `min_share` / 4.
    A cutoff of 0.75 * `min_share` thus keeps every heavy hitter and no key below `min_share` / 2.
    """
    num_counters = math.ceil(16 / min_share)
    max_items = math.ceil(2 / min_share)

    summaries, kind_structs = {}, []
    for kind in (REPO, ACTOR):
        key_col = col(KEY_COLUMNS[kind])
        summaries[f"{kind}_events"] = value_count(key_col)
        summaries[f"{kind}_names"] = frequent_items(
            key_col, max_items + 1, num_counters
        )
        kind_structs.append(
            struct(
                lit(kind).alias("stat_kind"),
                col(f"{kind}_events").alias("kind_events"),
                col(f"{kind}_names").alias("frequent"),
            )
        )

    return (
        summarize(events, **summaries)
        .select(inline(array(*kind_structs)))
        .select(
            "stat_kind",
            inline("frequent").alias("stat_key", "estimated_events"),
            "kind_events",
        )
        .filter(col("stat_key").isNotNull())
        .filter(col("estimated_events") >= 0.75 * min_share * col("kind_events"))
    )
