"""Streaming upserts into the match dimension."""

from functools import partial

from pyspark.sql import DataFrame

from pitchlake.operators.survivors import latest_per_key
from pitchlake.star.dimensions import extract_match_versions
from pitchlake.streaming.runtime import Destination, LiveTable


def track_matches(raw_matches: DataFrame, destination: Destination) -> LiveTable:
    """Upsert each batch into the match table, keeping the most recently landed version and its `landed_at`.

    Existing and incoming rows are deduplicated with the same rule as the batch dimension, so the result is
    independent of batch order and the stream is stateless.
    """
    get_latest = partial(latest_per_key, key="match_id")
    return destination.merge(
        extract_match_versions(raw_matches),
        "match_id",
        summarise=get_latest,
        combine=get_latest,
    )
