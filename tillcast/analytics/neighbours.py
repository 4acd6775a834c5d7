"""Nearest-neighbour search over each store's morning bill counts."""

from __future__ import annotations

from datetime import time

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillcast.functions.clock import MINUTE, to_micros, time_of_day
from tillcast.operators.calendar import bills_in_history
from tillcast.session import spread
from tillcast.settings import DEFAULTS, MID_LUNCH_TIME, Settings

_QUARTER_HOUR = 15 * MINUTE
_NEIGHBOURS_SCHEMA = "store_id bigint, day date, place int, similar_day date, distance bigint, later_headers bigint"


def find_similar_days(
    headers: DataFrame,
    num_neighbours: int = 5,
    cutoff: time = MID_LUNCH_TIME,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """For each store and day, find the earlier days with the most similar 15-minute bill counts before `cutoff`.

    Uses squared Euclidean distance, breaking ties by the most recent day. Spark aggregates each store to
    one count per day and 15-minute bucket. One task then runs an exact search on that small matrix and emits
    only the nearest neighbours, which avoids shuffling pairs of days.
    """

    # Nested so that it is pickled by value and executors do not need this package installed.
    def find_neighbours(counts: pa.Table) -> pa.Table:
        days, row_idx = np.unique(counts["day"].to_numpy(), return_inverse=True)
        col_idx = counts["quarter"].to_numpy()
        matrix = np.zeros((len(days), col_idx.max() + 1), dtype=np.int64)
        matrix[row_idx, col_idx] = counts["count"].to_numpy()
        counts_after_cutoff = matrix[:, 0]
        features = matrix[:, 1:]

        results = []
        for day_idx in range(len(days)):
            distances = np.square(features[:day_idx][::-1] - features[day_idx]).sum(
                axis=1
            )
            offsets = np.argsort(distances, kind="stable")[:num_neighbours]
            ranks = np.arange(1, len(offsets) + 1)
            results.append(
                np.stack(
                    [
                        np.full_like(ranks, day_idx),
                        ranks,
                        day_idx - 1 - offsets,
                        distances[offsets],
                    ]
                )
            )
        day_idx, rank, neighbour_idx, distance = np.concatenate(results, axis=1)
        return pa.table(
            {
                "store_id": pa.repeat(counts["store_id"][0], len(day_idx)),
                "day": days[day_idx],
                "place": rank.astype(np.int32),
                "similar_day": days[neighbour_idx],
                "distance": distance,
                "later_headers": counts_after_cutoff[neighbour_idx],
            }
        )

    # The 15-minute buckets are numbered from 1; bucket 0 holds bills opened at or after the cutoff.
    opened_time = time_of_day("opened_at")
    bucket = F.when(
        opened_time < to_micros(cutoff), F.floor(opened_time / _QUARTER_HOUR) + 1
    ).otherwise(0)
    counts_df = (
        bills_in_history(headers, settings)
        .groupBy("store_id", "day", bucket.alias("quarter"))
        .count()
    )
    return (
        spread(counts_df, "store_id")
        .groupBy("store_id")
        .applyInArrow(find_neighbours, _NEIGHBOURS_SCHEMA)
    )
