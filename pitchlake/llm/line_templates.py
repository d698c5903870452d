"""Template-based removal of boilerplate lines, using only DataFrame functions.

Lines are parsed like log messages (He et al., 2017, "Drain"). A fixed-depth parse tree routes each line to a leaf by
its token count and leading tokens, and the lines in each leaf are generalised into templates with wildcards for
variable fields. Here the tree paths are grouping keys and variable fields are detected from token counts over the
whole leaf, so the result is independent of line order and partitioning.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_repeat,
    coalesce,
    col,
    element_at,
    expr,
    greatest,
    least,
    lit,
    ltrim,
    octet_length,
    posexplode,
    regexp_count,
    regexp_replace,
    replace,
    sequence,
    size,
    sort_array,
    split,
    substring_index,
    transform,
    trim,
    when,
    xxhash64,
    zip_with,
)

from pitchlake.functions.columns import alias_columns
from pitchlake.llm.copy_groups import find_copy_groups
from pitchlake.llm.texts import unused_column_name, text_key, join_text_results
from pitchlake.operators.joins import semi_join, lookup_join
from pitchlake.operators.ranking import with_group_totals
from pitchlake.sources.scratch import ScratchTables

WILDCARD = "<*>"
TOKEN_WITH_DIGIT = r"(?<![^ ])[^ 0-9]*+[0-9][^ ]*+"
DIGIT_OR_ODD_SPACE = r"[0-9\t-\r]"
WHITE_SPACE = " \t\v\f\r"
TEMPLATE_KEY = ["leaf", "template_key"]


@dataclass(frozen=True)
class BoilerplateRule:
    """Thresholds for grouping lines into templates and classifying templates as boilerplate.

    Lines share a template only if they match on their first `depth` tokens and on a fraction `similarity` of all
    their tokens (at least `depth` + 2). Tokens containing digits match each other, unless they make up most of a line,
    in which case the line is treated as data. A template is recurring if it appears in at least `min_documents`
    distinct texts: exact duplicates count once, and repeats within a document are ignored.

    With `spare_copies`, each near-duplicate cluster also counts once. Lines that recur only because of near duplicates
    are kept, since removing them would defeat near-duplicate detection. Other recurring lines are still removed from them.
    """

    min_documents: int = 5
    depth: int = 2
    similarity: float = 0.6
    spare_copies: bool = False


def drop_template_lines(
    docs: DataFrame, rule: BoilerplateRule = BoilerplateRule(), keep_first: bool = False
) -> DataFrame:
    """Remove recurring lines from `text` and record their zero-based line numbers in `dropped_lines`.

    With `keep_first`, each template's lines are kept in the text with the smallest `doc_id`, so no template is
    removed from the corpus entirely. Tied texts all keep them, and null ids sort last. Exact duplicates are treated
    identically, as are that text's near duplicates if `rule.spare_copies` is set. Blank lines are preserved, a null
    text stays null, and a text with every line removed becomes empty.
    """
    return _remove_lines(
        docs, _find_lines_to_drop(docs, rule, keep_first), "dropped_lines"
    )


def remove_boilerplate(
    docs: DataFrame, rule: BoilerplateRule = BoilerplateRule(), keep_first: bool = False
) -> DataFrame:
    """Remove recurring lines like `drop_template_lines`, but return only the input columns."""
    temp_col = unused_column_name(docs)
    return _remove_lines(
        docs, _find_lines_to_drop(docs, rule, keep_first), temp_col
    ).drop(temp_col)


def _find_lines_to_drop(
    docs: DataFrame, rule: BoilerplateRule, keep_first: bool
) -> DataFrame:
    lines = _parse_lines(docs, rule.depth)
    with ScratchTables(docs.sparkSession) as scratch:
        occurrences = scratch.store(lines.drop("masked"))
        leaves = occurrences.groupBy("leaf").agg(
            *alias_columns(size="count(*)", mixed="min(line_key) < max(line_key)")
        )
        # Only these leaves need tokenizing: in any other leaf, a line is its own template or is too rare to recur.
        mixed_leaves = scratch.store(
            leaves.filter(f"mixed AND size >= {rule.min_documents}").select("leaf")
        )
        variants = scratch.store(
            semi_join(lines.select("leaf", "masked"), mixed_leaves, ["leaf"]).distinct()
        )
        parsed = lookup_join(
            occurrences,
            _extract_templates(variants, rule.depth, rule.similarity),
            ["leaf", "line_key"],
        )
        parsed = parsed.withColumn(
            "template_key", coalesce("template_key", "line_key")
        ).drop("line_key")
        recurring = _find_recurring_lines(
            scratch.store(parsed), "text_key", rule.min_documents
        )
        if rule.spare_copies:
            candidate_lines = scratch.store(recurring.drop("first_id"))
            candidate_docs = semi_join(
                docs.select("doc_id", text_key(), "text"), candidate_lines, ["text_key"]
            )
            clustered = scratch.store(
                lookup_join(
                    candidate_lines, find_copy_groups(candidate_docs), ["text_key"]
                )
            )
            recurring = scratch.store(
                _find_recurring_lines(clustered, "copy_group", rule.min_documents)
            )
            # Treat each cluster as one document, using the smallest id among its members that contain the template.
            recurring = with_group_totals(
                recurring, [*TEMPLATE_KEY, "copy_group"], holder_id="min(doc_id)"
            )
            recurring = recurring.withColumn("doc_id", col("holder_id"))
        return scratch.result(_aggregate_dropped_lines(recurring, keep_first))


def _parse_lines(docs: DataFrame, depth: int) -> DataFrame:
    """Return one row per non-blank line, with its `masked` text and parse tree `leaf`."""
    texts = docs.select("doc_id", text_key(), "text")
    lines = texts.select(
        "doc_id", "text_key", posexplode(split("text", "\n")).alias("line_no", "line")
    )
    non_blank_lines = lines.filter(ltrim("line", lit(WHITE_SPACE)) != "")
    masked = non_blank_lines.withColumn("masked", _mask_digit_tokens(col("line"))).drop(
        "line"
    )
    tree_path = [_token_count(col("masked")), substring_index("masked", " ", depth)]
    return masked.withColumns(
        {"leaf": xxhash64(*tree_path), "line_key": xxhash64("masked")}
    )


def _token_count(line: Column) -> Column:
    return octet_length(line) - octet_length(replace(line, lit(" "))) + 1


def _mask_digit_tokens(line: Column) -> Column:
    """Collapse whitespace and replace tokens containing digits with a wildcard, unless they make up most of the line."""
    normalized = trim(regexp_replace(line, r"\s+", " "))
    is_data = 2 * regexp_count(normalized, lit(TOKEN_WITH_DIGIT)) > _token_count(
        normalized
    )
    return (
        when(~line.rlike(DIGIT_OR_ODD_SPACE) & ~line.contains("  "), trim(line))
        .when(is_data, normalized)
        .otherwise(regexp_replace(normalized, TOKEN_WITH_DIGIT, WILDCARD))
    )


def _extract_templates(variants: DataFrame, depth: int, similarity: float) -> DataFrame:
    """Compute each distinct line's `template_key` by keeping its highest-support tokens and masking the rest.

    A token's support is the number of lines in the leaf that have it at the same position.
    """
    keyed = variants.withColumn("line_key", xxhash64("masked"))
    tokens = keyed.select(
        "leaf", "line_key", posexplode(split("masked", " ")).alias("position", "token")
    )
    token_support = with_group_totals(
        tokens, ["leaf", "position", "token"], support="count(*)"
    )
    lines = token_support.groupBy("leaf", "line_key").agg(
        *alias_columns(
            fields="sort_array(collect_list(struct(position, token, support)))"
        )
    )
    num_tokens = size("fields")
    num_constants = least(
        num_tokens,
        greatest(expr(f"int(ceil({similarity} * size(fields)))"), lit(depth + 2)),
    )
    min_support = element_at(sort_array("fields.support", asc=False), num_constants)
    template = zip_with(
        "fields",
        array_repeat(min_support, num_tokens),
        lambda field, threshold: when(
            field.support >= threshold, field.token
        ).otherwise(WILDCARD),
    )
    return lines.select(
        "leaf", "line_key", xxhash64(array_join(template, " ")).alias("template_key")
    )


def _find_recurring_lines(
    parsed: DataFrame, doc_key: str, min_documents: int
) -> DataFrame:
    """Return lines whose template has at least `min_documents` distinct `doc_key` values, adding its `first_id`."""
    counts = parsed.groupBy(*TEMPLATE_KEY).agg(
        *alias_columns(holders=f"count(DISTINCT {doc_key})", first_id="min(doc_id)")
    )
    boilerplate = counts.filter(f"holders >= {min_documents}")
    return (
        lookup_join(parsed, boilerplate, TEMPLATE_KEY)
        .filter("holders IS NOT NULL")
        .drop("holders")
    )


def _aggregate_dropped_lines(recurring: DataFrame, keep_first: bool) -> DataFrame:
    """Collect sorted line numbers into `dropped_lines` for each text that has lines to drop."""
    lines = recurring.groupBy("text_key", "line_no").agg(
        *alias_columns(is_first="bool_or(doc_id <=> first_id)")
    )
    dropped = lines.filter("NOT is_first") if keep_first else lines
    return dropped.groupBy("text_key").agg(
        *alias_columns(dropped_lines="sort_array(collect_list(line_no))")
    )


def _remove_lines(
    docs: DataFrame, lines_to_drop: DataFrame, output_col: str
) -> DataFrame:
    """Remove the given lines from each document and record their line numbers in `output_col`."""
    joined = join_text_results(
        docs, lines_to_drop.withColumnRenamed("dropped_lines", output_col)
    )
    dropped_indices = col(output_col)

    def join_remaining_lines(lines: Column) -> Column:
        remaining_indices = array_except(
            sequence(lit(0), size(lines) - 1), dropped_indices
        )
        return array_join(
            transform(remaining_indices, lambda index: lines[index]), "\n"
        )

    # Wrap the lines in a single-element array so the text is split once rather than once per line lookup.
    cleaned_text = transform(array(split("text", "\n")), join_remaining_lines)[0]
    text = when(dropped_indices.isNull(), col("text")).otherwise(cleaned_text)
    return joined.withColumns(
        {
            "text": text,
            output_col: coalesce(dropped_indices, array().cast("array<int>")),
        }
    )
