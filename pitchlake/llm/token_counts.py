"""Token totals by source, language and tokenizer version, maintained incrementally from signed deltas.

Totals are additive, so an update processes only the affected documents: an insert adds a document's counts, a delete
subtracts them, and a revision does both. The full corpus is never recounted.
"""

import uuid
from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    inline,
    lit,
    octet_length,
    regexp_count,
    size,
    struct,
    zeroifnull,
)
from pyspark.sql.types import StructType

from pitchlake.functions.columns import alias_columns
from pitchlake.llm.bpe import BytePairCodec
from pitchlake.sources.filesystem import Journal
from pitchlake.sources.tables import empty_table, store

TokenCounter = Callable[[Column], Column]

GROUP_KEY = ("source", "lang", "tokenizer")
TOTALS_SCHEMA = "source string, lang string, tokenizer string, n_documents long, n_bytes long, n_tokens long"


def count_words(text: Column) -> Column:
    """Count the words separated by ASCII whitespace."""
    return regexp_count(text, lit(r"\S+"))


def byte_pair_counter(codec: BytePairCodec) -> TokenCounter:
    """Return a function that counts the BPE tokens the codec produces for a text."""
    return lambda text: size(codec.encode(text))


def count_tokens(docs: DataFrame, tokenizers: Mapping[str, TokenCounter]) -> DataFrame:
    """Return `doc_id`, `source`, `lang`, `n_bytes` and `n_tokens` for each document and named `tokenizer` version.

    Null text is treated as empty, and duplicate rows are counted separately.
    """
    text = coalesce("text", lit(""))
    counts = [
        struct(*alias_columns(tokenizer=lit(name), n_tokens=counter(text)))
        for name, counter in tokenizers.items()
    ]
    counts_df = docs.select(
        "doc_id",
        "source",
        "lang",
        *alias_columns(n_bytes=octet_length(text), counts=array(*counts)),
    )
    return counts_df.select("doc_id", "source", "lang", "n_bytes", inline("counts"))


def inserted(counts: DataFrame) -> DataFrame:
    """Build the delta that adds the given `count_tokens` results to the totals."""
    return counts.select(
        *GROUP_KEY,
        *alias_columns(n_documents="1", n_bytes="n_bytes", n_tokens="n_tokens"),
    )


def build_deletion_delta(counts: DataFrame) -> DataFrame:
    """Build the delta that subtracts previously inserted `count_tokens` results from the totals."""
    return counts.select(
        *GROUP_KEY,
        *alias_columns(n_documents="-1", n_bytes="-n_bytes", n_tokens="-n_tokens"),
    )


def build_revision_delta(old_counts: DataFrame, new_counts: DataFrame) -> DataFrame:
    """Build the delta that replaces documents' counts, even if their source or language has changed."""
    return build_deletion_delta(old_counts).unionByName(inserted(new_counts))


class TokenLedger:
    """Persisted token totals that apply each named batch of deltas exactly once. Supports one writer at a time.

    A commit writes the totals to a new snapshot directory and then publishes one small journal entry with the batch
    id. A failure at any point leaves either the old totals or the new ones, so retrying a commit is always safe.
    """

    def __init__(self, spark: SparkSession, location: str):
        self._spark = spark
        self._location = location
        self._journal = Journal(spark, f"{location}/commits")
        self._committed = {entry["batch"] for entry in self._journal.entries()}

    def totals(self) -> DataFrame:
        """Return `n_documents`, `n_bytes` and `n_tokens` for each non-empty group, including those with null keys."""
        latest_commit = self._journal.latest()
        if latest_commit is None:
            return empty_table(self._spark, StructType.fromDDL(TOTALS_SCHEMA))
        return self._spark.read.schema(TOTALS_SCHEMA).parquet(
            f"{self._location}/{latest_commit['totals']}"
        )

    def commit(self, batch_id: str, deltas: DataFrame) -> bool:
        """Apply the deltas unless `batch_id` is already committed; return whether they were applied.

        Null counts are treated as zero. A batch that subtracts more than a group's total is rejected entirely.
        """
        if batch_id in self._committed:
            return False
        current = self.totals()
        sums = [
            zeroifnull(F.sum(name)).alias(name)
            for name in ("n_documents", "n_bytes", "n_tokens")
        ]
        merged = (
            current.unionByName(deltas.select(current.columns))
            .groupBy(*GROUP_KEY)
            .agg(*sums)
        )
        snapshot_dir = f"totals/{uuid.uuid4().hex}"
        totals = store(
            merged.filter("n_documents != 0 OR n_bytes != 0 OR n_tokens != 0"),
            f"{self._location}/{snapshot_dir}",
        )
        invalid_row = totals.filter(
            "n_documents <= 0 OR n_bytes < 0 OR n_tokens < 0"
        ).first()
        if invalid_row:
            raise ValueError(
                f"batch {batch_id} deletes counts that were never inserted, which would leave {invalid_row}"
            )
        self._journal.append({"batch": batch_id, "totals": snapshot_dir})
        self._committed.add(batch_id)
        return True
