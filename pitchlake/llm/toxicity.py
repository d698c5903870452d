"""Score document toxicity with a convolutional classifier and calibrate per-language thresholds."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, explode, lit, sequence

from pitchlake.functions.columns import alias_columns
from pitchlake.llm.convnet import ConvNet, hash_word_features
from pitchlake.llm.sampling import select_text_metadata, sample_texts
from pitchlake.llm.texts import map_texts, unused_column_name
from pitchlake.operators.joins import lookup_join
from pitchlake.operators.ranking import top_n_per_group
from pitchlake.sources.scratch import ScratchTables

DEFAULT_THRESHOLD = 0.5
THRESHOLD_STEPS = 100


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    sample_rows: int = 5000,
    sample_bytes: int = 16 * 2**20,
    steps: int = 300,
) -> ConvNet:
    """Train the classifier on the full text of documents whose `doc_id` has a `toxic` label of 0 or 1 in `labels`.

    Each class is sampled to at most `sample_rows` distinct texts and `sample_bytes` in total. Null labels, ids and
    texts are ignored, and a document with conflicting labels is treated as toxic. With no training examples, every
    text gets the same score, below 0.5. The class prior is computed over all distinct labelled texts, so it does
    not depend on the sample limits.
    """
    labelled_df = lookup_join(
        select_text_metadata(docs, "doc_id"), _get_binary_labels(labels), ["doc_id"]
    ).filter("label IS NOT NULL AND n_bytes > 0")
    with ScratchTables(docs.sparkSession) as scratch:
        candidates = scratch.store(labelled_df.drop("doc_id").distinct())
        prior = candidates.selectExpr(
            "(count_if(label = 1) + 1) / (count(*) + 2)"
        ).first()[0]
        samples = sample_texts(docs, candidates, sample_rows, sample_bytes)
    clean_features, toxic_features = (
        [hash_word_features(text) for text in samples.pop(label, [])]
        for label in (0, 1)
    )
    model = ConvNet()
    model.fit(clean_features, toxic_features, steps, prior)
    return model


def score_toxicity(docs: DataFrame, model: ConvNet) -> DataFrame:
    """Add a toxicity `score` from 0 to 1, based only on each document's full `text`. Null text is scored as empty."""
    return docs.withColumn("score", map_texts(model.score, "double"))


def calibrate_thresholds(
    scored_df: DataFrame, labels: DataFrame, min_examples: int = 10
) -> DataFrame:
    """Return the `threshold` for each `lang`, in steps of 0.01, that maximizes F1 over all its labelled documents.

    Ties go to the threshold nearest the default. Languages with fewer than `min_examples` documents in either class
    are omitted. A null language forms its own group.
    """
    labelled_df = lookup_join(
        scored_df.select("doc_id", "lang", "score"),
        _get_binary_labels(labels),
        ["doc_id"],
    ).filter("label IS NOT NULL")
    histogram = labelled_df.groupBy(
        "lang", *alias_columns(step=f"floor(score * {THRESHOLD_STEPS})")
    ).agg(*alias_columns(toxic="count_if(label = 1)", clean="count_if(label = 0)"))
    threshold_grid = histogram.withColumn(
        "cut", explode(sequence(lit(1), lit(THRESHOLD_STEPS - 1)))
    )
    metrics = threshold_grid.groupBy(
        "lang", *alias_columns(threshold=f"cut / {THRESHOLD_STEPS}")
    ).agg(
        *alias_columns(
            f1="try_divide(2 * sum(if(step >= cut, toxic, 0)), sum(toxic) + sum(if(step >= cut, toxic + clean, 0)))",
            examples="least(sum(toxic), sum(clean))",
        )
    )
    order_by = [desc("f1"), F.abs(col("threshold") - DEFAULT_THRESHOLD), "threshold"]
    best_thresholds = top_n_per_group(
        metrics.filter(f"examples >= {min_examples}"), ["lang"], order_by, 1
    )
    return best_thresholds.select("lang", "threshold")


def flag_toxic(scored_df: DataFrame, thresholds: DataFrame) -> DataFrame:
    """Add each document's language `threshold`, or the default, and set `flagged` if the score is at or above it."""
    join_key = unused_column_name(scored_df)
    joined_df = lookup_join(
        scored_df.drop("threshold"),
        thresholds.toDF(join_key, "threshold"),
        {"lang": join_key},
        nulls_match=True,
    )
    threshold = coalesce("threshold", lit(DEFAULT_THRESHOLD))
    return joined_df.withColumns(
        {"threshold": threshold, "flagged": col("score") >= threshold}
    )


def _get_binary_labels(labels: DataFrame) -> DataFrame:
    return (
        labels.filter("int(toxic) IN (0, 1)")
        .groupBy("doc_id")
        .agg(*alias_columns(label="max(int(toxic))"))
    )
