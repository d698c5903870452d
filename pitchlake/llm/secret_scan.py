"""Credential scanning for documents, using only built-in DataFrame functions.

A high-recall regex extracts candidate secrets. A random forest trained on labelled findings then filters out false
positives such as long words, identifiers, checksums and placeholders. Its features include the candidate's length,
character class transitions and dictionary coverage, along with the document path and surrounding words.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    coalesce,
    col,
    concat,
    desc,
    explode,
    explode_outer,
    expr,
    lit,
    lower,
    posexplode_outer,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    reverse,
    size,
    split,
    transform,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from pitchlake.functions.columns import alias_columns
from pitchlake.llm.forest_sql import fit_forest
from pitchlake.llm.texts import text_key
from pitchlake.operators.joins import semi_join, lookup_join
from pitchlake.sources.scratch import ScratchTables

# A candidate is a value of 6 or more characters after '=' or ':', or any run of 16 or more base64-style characters.
ASSIGNMENT = r"""[=:][ \t]{0,8}+["']?+"""
ASSIGNED_VALUE = rf"""{ASSIGNMENT}(?!//)[^\s"'<>,;&=:]{{6,}}+"""
LONG_RUN = r"(?<![\w+/À-ɏ-])[\w+/-]{16,}+(?![À-ɏ])"
CANDIDATE = f"{ASSIGNED_VALUE}|{LONG_RUN}"

WORD_PATTERN = r"[A-Za-z][a-z]{2,}+"
CHAR_CLASS_RUN = r"[a-z]+|[A-Z]+|[0-9]+|[^a-zA-Z0-9]+"
LETTER_DIGIT_BOUNDARY = r"[a-zA-Z](?=[0-9])|[0-9](?=[a-zA-Z])"
CONTEXT_CHARS = 60
FINDING_COLUMNS = ("path", "before", "candidate", "after")


@dataclass(frozen=True)
class SecretModel:
    """The most predictive context and path words, and the random forest as a SQL expression over the features."""

    cues: Sequence[str]
    probability: str


def build_corpus_dictionary(docs: DataFrame, min_count: int = 5) -> DataFrame:
    """Return each lowercased `word` of three or more ASCII letters that occurs at least `min_count` times."""
    spelling_counts = (
        docs.select(explode_outer(_extract_words("text")).alias("spelling"))
        .groupBy("spelling")
        .count()
    )
    word_counts = spelling_counts.groupBy(lower("spelling").alias("word")).agg(
        *alias_columns(uses="sum(count)")
    )
    return word_counts.filter(f"uses >= {min_count} AND word IS NOT NULL").select(
        "word"
    )


def find_candidates(docs: DataFrame, path_column: str = "source") -> DataFrame:
    """Extract each `candidate` with its `doc_id`, `path`, 0-based character offset `start`, and `before`/`after` context.

    Rows are deduplicated by id, path and text. Null or empty texts yield no candidates.
    """
    texts = docs.select("doc_id", col(path_column).alias("path"), "text")
    matched = texts.withColumn("hits", regexp_extract_all("text", lit(CANDIDATE), 0))
    segments = matched.select(
        "doc_id",
        "path",
        text_key(),
        "hits",
        when(size("hits") > 0, split("text", CANDIDATE)).alias("gaps"),
    )
    contexts_sql = f"""transform(hits, (hit, i) -> named_struct(
        'hit', hit,
        'span', bigint(length(gaps[i]) + length(hit)),
        'before', right(concat_ws('', get(gaps, i - 1), get(hits, i - 1), gaps[i]), {CONTEXT_CHARS}),
        'after', left(concat_ws('', gaps[i + 1], get(hits, i + 1)), {CONTEXT_CHARS})))"""
    # With a non-outer explode, the optimizer would infer a filter that evaluates the regex on every text again.
    exploded = segments.select(
        "doc_id", "path", "text_key", posexplode_outer(expr(contexts_sql))
    )
    distinct_hits = (
        exploded.filter("pos IS NOT NULL")
        .select("doc_id", "path", "text_key", "pos", "col.*")
        .distinct()
    )
    end_offset = F.sum("span").over(
        Window.partitionBy("doc_id", "path", "text_key").orderBy("pos")
    )
    candidate = regexp_replace("hit", f"^{ASSIGNMENT}", "")
    before = concat("before", regexp_extract("hit", f"^{ASSIGNMENT}", 0))
    return distinct_hits.select(
        "doc_id",
        "path",
        *alias_columns(
            start=end_offset - F.length(candidate), before=before, candidate=candidate
        ),
        "after",
    )


def fit_secret_model(
    findings: DataFrame,
    dictionary: DataFrame,
    sample_rows: int = 10_000,
    max_cues: int = 48,
    num_trees: int = 30,
    max_depth: int = 9,
) -> SecretModel:
    """Train on up to `sample_rows` distinct rows from `find_candidates` that have a non-null `is_secret` label.

    If the sample does not contain both classes, the model classifies every candidate as a secret.
    """
    labelled = (
        findings.select(*FINDING_COLUMNS, *alias_columns(label="int(is_secret)"))
        .filter("label IS NOT NULL")
        .distinct()
    )
    sort_key = xxhash64(*FINDING_COLUMNS, "label")
    with ScratchTables(findings.sparkSession) as scratch:
        sample = scratch.store(labelled.orderBy(sort_key).limit(sample_rows))
        positive_rate = sample.selectExpr("avg(label)").first()[0]
        if positive_rate in (None, 0, 1):
            return SecretModel((), "1D")
        cue_score_sql = (
            f"abs(sum(label) - count(*) * {positive_rate}D) / sqrt(count(*))"
        )
        cue_scores = (
            sample.select("label", explode(_extract_context_words()).alias("cue"))
            .groupBy("cue")
            .agg(*alias_columns(surprise=cue_score_sql))
        )
        top_cues = [
            row.cue
            for row in cue_scores.orderBy(desc("surprise"), "cue")
            .limit(max_cues)
            .collect()
        ]
        # Use a single sorted partition so that bootstrap sampling is reproducible on any cluster.
        training_data = scratch.store(
            _with_features(sample, dictionary, top_cues)
            .repartition(1)
            .sortWithinPartitions(sort_key)
        )
        return SecretModel(
            top_cues,
            fit_forest(
                training_data, list(_build_features(top_cues)), num_trees, max_depth
            ),
        )


def scan_secrets(
    docs: DataFrame,
    model: SecretModel,
    dictionary: DataFrame,
    path_column: str = "source",
    threshold: float = 0.5,
) -> DataFrame:
    """Return one row per candidate: `doc_id`, `path`, `start`, `length`, `fingerprint`, `score` and `is_secret`.

    The candidate value is omitted; use its SHA-256 fingerprint to find repeat occurrences. A null path contributes
    no words, and a score equal to the threshold counts as a secret.
    """
    with ScratchTables(docs.sparkSession) as scratch:
        features = _with_features(
            scratch.store(find_candidates(docs, path_column)), dictionary, model.cues
        )
        result_columns = alias_columns(
            fingerprint="sha2(candidate, 256)", score=model.probability
        )
        scored = features.select("doc_id", "path", "start", "length", *result_columns)
        return scratch.result(scored).withColumn("is_secret", col("score") >= threshold)


def _extract_words(text: Column | str, pattern: str = WORD_PATTERN) -> Column:
    return regexp_extract_all(text, lit(pattern), 0)


def _extract_context_words() -> Column:
    """Extract the words around a finding and in its path, each prefixed with a location tag."""

    def extract_lowercase_words(column: str) -> Column:
        return transform(
            _extract_words(coalesce(column, lit("")), "[A-Z]?[a-z]+|[A-Z]+"),
            lambda word: lower(word),
        )

    def tag_words(tag: str, words: Column) -> Column:
        return transform(words, lambda word: concat(lit(f"{tag}:"), word))

    preceding_words = reverse(extract_lowercase_words("before"))
    nearby_words = concat(
        F.slice(preceding_words, 1, 3), F.slice(extract_lowercase_words("after"), 1, 2)
    )
    return array_distinct(
        concat(
            tag_words("name", F.slice(preceding_words, 1, 1)),
            tag_words("near", nearby_words),
            tag_words("path", extract_lowercase_words("path")),
        )
    )


def _build_features(cues: Sequence[str]) -> dict[str, Column]:
    length = F.length("candidate")

    def matches_per_char(pattern: str) -> Column:
        return try_divide(regexp_count("candidate", lit(pattern)), length)

    features = {
        "length": length,
        "kind_changes": matches_per_char(CHAR_CLASS_RUN),
        "letter_digit_changes": matches_per_char(LETTER_DIGIT_BOUNDARY),
        "digits": matches_per_char("[0-9]"),
        "capitals": matches_per_char("[A-Z]"),
        "symbols": matches_per_char("[^a-zA-Z0-9]"),
        "coverage": try_divide("covered", length),
        "is_assigned": col("before").rlike(rf"{ASSIGNMENT}\z").cast("int"),
        **{
            f"cue_{index}": array_contains("cues", cue).cast("int")
            for index, cue in enumerate(cues)
        },
    }
    return {name: zeroifnull(feature) for name, feature in features.items()}


def _with_features(
    findings: DataFrame, dictionary: DataFrame, cues: Sequence[str]
) -> DataFrame:
    candidate_words = (
        findings.select("candidate")
        .distinct()
        .withColumn("word", explode(_extract_words("candidate")))
    )
    dictionary_matches = semi_join(
        candidate_words.withColumn("word", lower("word")), dictionary, ["word"]
    )
    coverage = dictionary_matches.groupBy("candidate").agg(
        *alias_columns(covered="sum(length(word))")
    )
    return (
        lookup_join(findings, coverage, ["candidate"])
        .withColumn("cues", _extract_context_words())
        .withColumns(_build_features(cues))
    )
