"""Bounded text sampling for fitting models and compression dictionaries."""

from collections import defaultdict
from typing import Any

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, octet_length

from pitchlake.llm.texts import text_key
from pitchlake.operators.ranking import top_n_per_group
from pitchlake.sources.scratch import ScratchTables

MAX_LABELS = 500
HASH_FRACTION_SQL = "double(conv(hex(substr(text_key, 1, 6)), 16, 10)) / pow(2, 48)"


def select_text_metadata(texts: DataFrame, *columns: str) -> DataFrame:
    """Select the given columns, plus `text_key` and `n_bytes` in place of the text itself."""
    return texts.select(*columns, text_key(), octet_length("text").alias("n_bytes"))


def sample_texts(
    texts: DataFrame, candidates: DataFrame, max_rows: int, max_bytes: int
) -> dict[Any, list[str]]:
    """Sample distinct non-empty texts, up to `max_rows` texts and `max_bytes` total bytes per label.

    `candidates` holds the `label`, `text_key` and `n_bytes` of the texts to sample from. The smallest keys are
    selected, so the sample is independent of partitioning and of how often a text is duplicated. Only the selected
    texts are shuffled. Raises `ValueError` if there are more than `MAX_LABELS` labels.
    """
    eligible = candidates.filter(
        f"label IS NOT NULL AND n_bytes BETWEEN 1 AND {max_bytes}"
    )
    cumulative_bytes = F.sum("n_bytes").over(
        Window.partitionBy("label").orderBy("text_key")
    )
    with ScratchTables(texts.sparkSession) as scratch:
        keys = scratch.store(eligible.select("label", "text_key", "n_bytes").distinct())
        label_counts = scratch.store(keys.groupBy("label").count())
        if label_counts.count() > MAX_LABELS:
            raise ValueError(f"a sample may have at most {MAX_LABELS} labels")
        # Keys are uniformly distributed, so prefiltering to the lowest leaves enough rows while bounding each label's task.
        prefiltered_keys = keys.join(broadcast(label_counts), "label").filter(
            f"{HASH_FRACTION_SQL} * count <= {2 * max_rows + 100}"
        )
        smallest_keys = top_n_per_group(
            prefiltered_keys.drop("count"), ["label"], ["text_key"], max_rows
        )
        sampled_keys = scratch.store(
            smallest_keys.withColumn("filled", cumulative_bytes).filter(
                f"filled <= {max_bytes}"
            )
        )
        sampled_texts = texts.select(text_key(), "text").join(
            broadcast(sampled_keys), "text_key"
        )
        rows = sampled_texts.select("label", "text_key", "text").distinct().collect()
    samples = defaultdict(list)
    for label, _, text in sorted(rows):
        samples[label].append(text)
    return dict(samples)
