"""Near-duplicate document detection using bottom-k MinHash sketches.

1. Collapse exact duplicates into a single node, with one sketch per node.
2. Build an inverted index on sketch values to find overlapping sketches. Near duplicates share many values, so a
   node can skip its longest posting lists (boilerplate) and still find all its matches in the rest.
3. Merge posting lists that start with the same node, keyed by that node as the `anchor`. A single shared passage
   produces many posting lists with nearly identical members.
4. Split the lists into bounded blocks. Each task compares one tile (a pair of blocks), first using the union
   sketch's similarity estimate and then the full shingle sets. It emits a spanning forest rather than all pairs.
5. Run a linear-cost first pass that compares only within blocks, which connects most of each large group. An
   exhaustive second pass then covers the pairs in each list that are not yet connected.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    expr,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    size,
    struct,
    to_json,
    when,
    xxhash64,
)

from pitchlake.functions.columns import alias_columns
from pitchlake.llm.sketches import SimilarityRule
from pitchlake.llm.texts import map_texts, unused_column_name, text_key
from pitchlake.operators.graphs.components import find_min_reachable_nodes
from pitchlake.operators.joins import lookup_join
from pitchlake.operators.ranking import top_n_per_group, with_group_totals
from pitchlake.sources.scratch import ScratchTables

SHINGLES_PER_BLOCK = 400_000
TILE_KEY = ["anchor", "low", "high"]
PARTNERS_SCHEMA = "anchor long, low int, high int, node long, component long, slot int, partners array<int>"

# The first pass skips values that appear in at most this many sketches.
SHORT_LIST_THRESHOLD = 8


def find_near_duplicate_groups(
    docs: DataFrame, rule: SimilarityRule = SimilarityRule(), block_size: int = 256
) -> DataFrame:
    """Group near duplicates, returning `doc_id`, `n_shingles`, `component_id`, `kept` and `text_key` per document.

    Text is split on ASCII whitespace and only A-Z is lowercased. `component_id` is the smallest `doc_id` in the
    document's connected component, and `kept` is true if that is the document's own id. A text shorter than the
    shingle width has one shingle. A null or blank text has no shingles and matches nothing.
    Rows are grouped by text, so ids need not be unique; a null id is kept only if its group has no non-null id.
    `block_size` is the number of texts per block and does not affect the result.
    """
    with ScratchTables(docs.sparkSession) as scratch:
        sketch = map_texts(rule.sketch, "n_shingles long, sketch array<long>").alias(
            "sketched"
        )
        sketched_docs = scratch.store(
            docs.select("doc_id", text_key(), sketch).select(
                "doc_id", "text_key", "sketched.*"
            )
        )
        nodes = scratch.store(_deduplicate_texts(sketched_docs))
        indexed_nodes = scratch.store(_with_anchors(nodes, rule))
        candidates = scratch.store(_with_texts(indexed_nodes, docs))

        first_pass_tiles = _build_intra_block_tiles(indexed_nodes, block_size)
        first_pass_components = find_min_reachable_nodes(
            scratch.store(_links(first_pass_tiles, candidates, rule))
        )
        labelled_nodes = scratch.store(
            _with_component(
                indexed_nodes.select("node", _text_weight(block_size), "anchors"),
                first_pass_components,
            )
        )
        second_pass_edges = scratch.store(
            _links(
                _build_unresolved_tiles(labelled_nodes, block_size), candidates, rule
            )
        )
        components = find_min_reachable_nodes(
            first_pass_components.toDF("source", "target").unionByName(
                second_pass_edges
            )
        )

        members = _with_component(
            indexed_nodes.select("node", "doc_id", "text_key"), components
        )
        groups = with_group_totals(
            members, ["component"], group_id="min(doc_id)"
        ).select("text_key", "group_id")
        ids_by_text = nodes.select("text_key", *alias_columns(first_id="doc_id")).join(
            groups, "text_key", "left"
        )
        grouped = lookup_join(sketched_docs, ids_by_text, ["text_key"]).select(
            "doc_id",
            "n_shingles",
            *alias_columns(component_id="coalesce(group_id, first_id, doc_id)"),
            "text_key",
        )
        kept_flag = alias_columns(kept="doc_id <=> component_id")
        return scratch.result(
            grouped.select(
                "doc_id", "n_shingles", "component_id", *kept_flag, "text_key"
            )
        )


def drop_near_duplicates(
    docs: DataFrame, rule: SimilarityRule = SimilarityRule()
) -> DataFrame:
    """Return the documents marked `kept` by `find_near_duplicate_groups`, deduplicated and with all their columns."""
    key_column = unused_column_name(docs)
    kept_keys = (
        find_near_duplicate_groups(docs, rule)
        .filter("kept")
        .select(struct("doc_id", "text_key").alias(key_column))
    )
    tie_breaker = to_json(
        struct(
            *(col(f"`{name.replace('`', '``')}`") for name in docs.drop("text").columns)
        )
    )
    # Deduplicating first bounds the rows per key and leaves them partitioned by the join key.
    deduplicated = top_n_per_group(
        docs.withColumn(key_column, struct("doc_id", text_key())),
        [key_column],
        [tie_breaker],
        1,
        rank=f"{key_column}rank",
    )
    return deduplicated.join(kept_keys, key_column, "left_semi").drop(
        key_column, f"{key_column}rank"
    )


def _deduplicate_texts(rows: DataFrame) -> DataFrame:
    """Return one `node` per distinct non-blank text, with its smallest `doc_id`. Node ids are stable only once stored."""
    aggregations = alias_columns(
        doc_id="min(doc_id)", n_shingles="first(n_shingles)", sketch="first(sketch)"
    )
    texts = rows.filter("n_shingles > 0").groupBy("text_key").agg(*aggregations)
    return texts.withColumn("node", monotonically_increasing_id())


def _with_anchors(nodes: DataFrame, rule: SimilarityRule) -> DataFrame:
    """Return the nodes that could have a match, with the `anchors` of their posting lists and their `first_anchor`.

    Uses prefix filtering: two sketches with n values in common still share one after each drops its n - 1 most frequent.
    """
    postings = nodes.select("node", explode("sketch").alias("value"))
    list_stats = (
        postings.groupBy("value")
        .agg(*alias_columns(length="count(*)", anchor="min(node)"))
        .filter("length > 1")
    )
    shared_postings = lookup_join(postings, list_stats, ["value"]).filter(
        "length IS NOT NULL"
    )
    sorted_lists = shared_postings.groupBy("node").agg(
        *alias_columns(lists="sort_array(collect_list(struct(length, value, anchor)))")
    )
    # The union of a very small set and any match fits in one sketch, so the required overlap is exact, not estimated.
    numerator, denominator = rule.ratio.as_integer_ratio()
    exact_min_shared = expr(
        f"(n_shingles * {numerator} + {denominator - 1}) div {denominator}"
    )
    fits_in_sketch = col("n_shingles") * denominator <= rule.sketch_size * numerator
    prefix_length = (
        size("lists")
        - when(fits_in_sketch, exact_min_shared).otherwise(rule.min_shared)
        + 1
    ).cast("int")
    candidate_nodes = (
        nodes.join(sorted_lists, "node")
        .filter(prefix_length > 0)
        .withColumn("lists", F.slice("lists", 1, prefix_length))
    )
    first_anchor = (
        f"array_min(filter(lists, list -> list.length > {SHORT_LIST_THRESHOLD}).anchor)"
    )
    anchors = alias_columns(
        anchors="array_distinct(lists.anchor)", first_anchor=first_anchor
    )
    return candidate_nodes.select(*nodes.columns, *anchors)


def _with_texts(indexed_nodes: DataFrame, docs: DataFrame) -> DataFrame:
    joined = lookup_join(
        docs.select("doc_id", text_key(), "text"),
        indexed_nodes,
        ["doc_id", "text_key"],
        nulls_match=True,
    )
    return joined.filter("node IS NOT NULL").dropDuplicates(["node"])


def _text_weight(block_size: int) -> Column:
    """Return the number of block slots a text occupies. Long texts occupy more than one."""
    return expr(
        f"least({block_size}, ceil(n_shingles * {block_size} / {SHINGLES_PER_BLOCK}))"
    ).alias("weight")


def _with_component(rows: DataFrame, components: DataFrame) -> DataFrame:
    return lookup_join(rows, components, ["node"]).withColumn(
        "component", coalesce("component", "node")
    )


def _assign_block(blocks: str, *salt: str) -> Column:
    return pmod(xxhash64("node", *salt), col(blocks)).cast("int")


def _build_intra_block_tiles(indexed_nodes: DataFrame, block_size: int) -> DataFrame:
    """Pair each block of a long posting list with itself. Multi-block lists are hashed with two salts so blocks overlap."""
    postings = indexed_nodes.select(
        "node", _text_weight(block_size), *alias_columns(anchor="first_anchor")
    ).filter("anchor IS NOT NULL")
    with_sizes = with_group_totals(
        postings,
        ["anchor"],
        blocks=f"int(ceil(sum(weight) / {block_size}))",
        members="count(*)",
    )
    salted = with_sizes.filter("members > 1").withColumn(
        "deal", expr("explode(sequence(0, least(blocks - 1, 1)))")
    )
    block = col("deal") * col("blocks") + _assign_block("blocks", "deal")
    return salted.select(
        "anchor",
        "node",
        *alias_columns(
            component="node", after="0L", block=block, low=block, high=block
        ),
    )


def _build_unresolved_tiles(labelled_nodes: DataFrame, block_size: int) -> DataFrame:
    """Build tiles covering every pair in a posting list that is neither connected nor covered by an earlier list.

    Nodes with the same component or the same earliest list form a subgroup (`circle`) that needs no internal
    comparisons. A long list's largest subgroup gets dedicated blocks, which are paired only with the other blocks.
    """
    # Node ids are non-negative, so bitwise complements identify list subgroups without colliding with component ids.
    subgroups_sql = (
        "if(earliest < anchor, array(component, ~earliest), array(component))"
    )
    postings = labelled_nodes.select(
        "*", *alias_columns(earliest="array_min(anchors)", anchor="explode(anchors)")
    )
    postings = postings.select(
        "anchor", "node", "weight", "component", *alias_columns(circles=subgroups_sql)
    )
    by_subgroup = postings.withColumn("circle", explode("circles")).groupBy(
        "anchor", "circle"
    )
    total_weight = "sum(weight) FILTER (WHERE circle >= 0)"
    main_weight = f"if({total_weight} > {block_size}, max(weight), 0)"
    layout_columns = alias_columns(
        components="count_if(circle >= 0)",
        main=f"if({main_weight} > 0, max(struct(weight, circle)).circle, NULL)",
        main_blocks=f"int(ceil({main_weight} / {block_size}))",
        other_blocks=f"int(ceil(({total_weight} - {main_weight}) / {block_size}))",
    )
    list_layouts = (
        by_subgroup.agg(*alias_columns(weight="sum(weight)"))
        .groupBy("anchor")
        .agg(*layout_columns)
    )
    unresolved = lookup_join(postings, list_layouts, ["anchor"]).filter(
        "components > 1 AND other_blocks > 0"
    )
    in_main = expr("array_contains(circles, main)")
    other_blocks = col("other_blocks")
    block = when(in_main, other_blocks + _assign_block("main_blocks")).otherwise(
        _assign_block("other_blocks")
    )
    last_paired_block = (
        when(in_main, other_blocks).otherwise(other_blocks + col("main_blocks")) - 1
    )
    paired = unresolved.withColumn("block", block).withColumn(
        "opposite", explode(sequence(lit(0), last_paired_block))
    )
    block_pair = alias_columns(
        low="least(block, opposite)", high="greatest(block, opposite)"
    )
    return paired.select(
        "anchor",
        "node",
        "component",
        *alias_columns(after="anchor"),
        "block",
        *block_pair,
    )


def _links(tiles: DataFrame, candidates: DataFrame, rule: SimilarityRule) -> DataFrame:
    """Return verified edges between components. Only texts with a sketch match are shuffled to their tile.

    Each tile skips pairs that share a posting list whose anchor is less than the tile's `after` value.
    """
    earlier_anchors = alias_columns(earlier="filter(anchors, other -> other < after)")
    with_sketches = lookup_join(
        tiles, candidates.select("node", "n_shingles", "sketch", "anchors"), ["node"]
    )
    with_sketches = with_sketches.select(
        *TILE_KEY,
        "node",
        "component",
        "block",
        "n_shingles",
        "sketch",
        *earlier_anchors,
    )
    sketch_matches = with_sketches.groupBy(*TILE_KEY).applyInArrow(
        lambda tile: rule.plausible_partners(tile), PARTNERS_SCHEMA
    )
    with_texts = lookup_join(
        sketch_matches, candidates.select("node", "text"), ["node"]
    )
    return with_texts.groupBy(*TILE_KEY).applyInArrow(
        lambda tile: rule.confirmed_links(tile), "source long, target long"
    )
