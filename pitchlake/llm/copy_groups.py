"""Near-duplicate clustering with full-text MinHash sketches, using only DataFrame functions.

Texts that share a sketch value are compared against two anchors: the text with the smallest id, and one chosen
pseudo-randomly per value. This keeps the cost linear regardless of cluster size. Every edge is verified on the full
shingle hash sets, so unrelated texts are never grouped, but a text with few matches in a large bucket may be missed.
"""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_remove,
    explode,
    greatest,
    lit,
    monotonically_increasing_id,
    sequence,
    size,
    sort_array,
    split,
    transform,
    translate,
    xxhash64,
)

from pitchlake.functions.columns import alias_columns
from pitchlake.llm.sketches import SimilarityRule
from pitchlake.operators.graphs.components import find_min_reachable_nodes
from pitchlake.operators.joins import semi_join, lookup_join
from pitchlake.sources.scratch import ScratchTables


def find_copy_groups(
    texts: DataFrame, rule: SimilarityRule = SimilarityRule(sketch_size=32)
) -> DataFrame:
    """Assign a `copy_group` id to each distinct `text_key`. Expects `doc_id`, `text_key` and `text` columns."""
    unique_texts = texts.groupBy("text_key").agg(
        *alias_columns(doc_id="min(doc_id)", text="first(text)")
    )
    shingles = _shingle_hashes(rule.width)
    node_cols = {
        "node": monotonically_increasing_id(),
        "sketch": F.slice(sort_array(shingles), 1, rule.sketch_size),
    }
    with ScratchTables(texts.sparkSession) as scratch:
        nodes = scratch.store(unique_texts.withColumns(node_cols))
        pairs = scratch.store(_find_candidate_pairs(nodes, rule))
        paired_nodes = semi_join(
            nodes,
            pairs.selectExpr("explode(array(source, target)) AS node").distinct(),
            ["node"],
        )
        shingle_sets = scratch.store(
            paired_nodes.select("node", shingles.alias("shingles"))
        )
        edges = _with_overlap(pairs, shingle_sets).filter(
            f"shared * {rule.ratio.denominator} >= (size(ours) + size(theirs) - shared) * {rule.ratio.numerator}"
        )
        clustered = nodes.join(find_min_reachable_nodes(edges), "node", "left")
        return scratch.result(
            clustered.select(
                "text_key", *alias_columns(copy_group="coalesce(component, node)")
            )
        )


def _shingle_hashes(width: int) -> Column:
    """Hash each distinct `width`-word shingle, split as in `tokenize_on_whitespace`. Shorter texts yield one shingle."""

    def hash_word_windows(words: Column) -> Column:
        starts = sequence(lit(1), greatest(size(words) - width + 1, lit(1)))
        return transform(starts, lambda start: xxhash64(F.slice(words, start, width)))

    normalized = translate(
        "text", string.ascii_uppercase + "\t\n\v\f\r", string.ascii_lowercase + " " * 5
    )
    # Wrap the tokens in a single-element array so the text is split once rather than once per shingle.
    return array_distinct(
        transform(array(array_remove(split(normalized, " "), "")), hash_word_windows)[0]
    )


def _find_candidate_pairs(nodes: DataFrame, rule: SimilarityRule) -> DataFrame:
    """Return the node-anchor pairs, as `source` and `target`, whose sketches meet the overlap threshold."""
    postings = nodes.select(
        "node",
        "doc_id",
        xxhash64("text_key").alias("lot"),
        explode("sketch").alias("value"),
    )
    anchor_aggs = alias_columns(
        length="count(*)",
        first="min_by(node, struct(doc_id IS NULL, doc_id, lot))",
        drawn="min_by(node, xxhash64(lot, value))",
    )
    buckets = postings.groupBy("value").agg(*anchor_aggs).filter("length > 1")
    bucket_members = lookup_join(
        postings.select("node", "value"), buckets, ["value"]
    ).filter("length IS NOT NULL")
    node_anchors = bucket_members.selectExpr(
        "node", "explode(array(first, drawn)) AS anchor"
    ).filter("node != anchor")
    pairs = node_anchors.select(
        *alias_columns(source="greatest(node, anchor)", target="least(node, anchor)")
    ).distinct()
    # When the union of two matching texts does not fill a sketch, their overlap is exact and meets the similarity ratio.
    predicate = f"shared >= {rule.min_shared} OR shared * {rule.ratio.denominator} >= size(ours) * {rule.ratio.numerator}"
    return (
        _with_overlap(pairs, nodes.select("node", "sketch"))
        .filter(predicate)
        .select("source", "target")
    )


def _with_overlap(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Add each pair's source set (`ours`), target set (`theirs`) and intersection size (`shared`)."""
    joined = lookup_join(
        lookup_join(pairs, sets.toDF("source", "ours"), ["source"]),
        sets.toDF("target", "theirs"),
        ["target"],
    )
    return joined.select(
        "*", *alias_columns(shared="bigint(size(array_intersect(ours, theirs)))")
    )
