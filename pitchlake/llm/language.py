"""Compression-based language identification: predict the language whose dictionary compresses the text best."""

import string
from collections.abc import Mapping
from functools import partial

import pyarrow as pa
import regex
import zstandard
from pyspark.sql import Column, DataFrame

from pitchlake.functions.columns import alias_columns
from pitchlake.llm.sampling import select_text_metadata, sample_texts
from pitchlake.llm.texts import map_slices, with_struct_fields

UNDETERMINED = "und"
MIN_MARGIN = 0.005
PREDICTION_TYPE = pa.struct(
    {"lang_pred": pa.string(), "score": pa.float64(), "rejected": pa.bool_()}
)

LETTER_PATTERN = regex.compile(r"\p{L}")
PUNCTUATION_AND_DIGITS = (string.punctuation + string.digits).encode()

# Compress in independent chunks, since a long text would otherwise act as its own dictionary.
CHUNK_BYTES = 2048


def fit_language_dictionaries(
    labelled_docs: DataFrame,
    sample_rows: int = 1000,
    excerpt_chars: int = 1000,
    dictionary_bytes: int = 128 * 2**10,
) -> dict[str, bytes]:
    """Build a raw-content Zstandard dictionary for each `lang` from a bounded sample of its `text` values.

    Each dictionary is limited to `sample_rows` distinct excerpts and `dictionary_bytes` in total. Excerpts come from
    the middle of a text to avoid headers and footers. Rows with no language or no letters provide no training signal.
    """
    excerpt_expr = f"substr(text, greatest(1, (length(text) - {excerpt_chars}) div 2), {excerpt_chars})"
    excerpts = labelled_docs.select(*alias_columns(label="lang", text=excerpt_expr))
    samples = sample_texts(
        excerpts, select_text_metadata(excerpts, "label"), sample_rows, dictionary_bytes
    )
    contents = {language: " ".join(texts) for language, texts in samples.items()}
    return {
        language: _normalize_text(content)
        for language, content in contents.items()
        if LETTER_PATTERN.search(content)
    }


def identify_languages(
    docs: DataFrame, dictionaries: Mapping[str, bytes], min_margin: float = MIN_MARGIN
) -> DataFrame:
    """Add `lang_pred`, `score` and `rejected` columns, using only each document's full `text`. Does not shuffle.

    `lang_pred` is the language with the smallest compressed size, with ties broken alphabetically. `score` is the
    margin: the relative size reduction over the second-best result, including a no-dictionary baseline. A document
    is `rejected` if the margin is below `min_margin`, which is typical of very short texts, evenly mixed languages
    and unknown scripts. If the text is null or has no letters, or there are no dictionaries, the document is
    labelled 'und', scored 0 and rejected.
    """
    return with_struct_fields(docs, _prediction_column(dictionaries, min_margin))


def drop_unidentified(
    docs: DataFrame, dictionaries: Mapping[str, bytes], min_margin: float = MIN_MARGIN
) -> DataFrame:
    """Drop documents that `identify_languages` would reject, leaving the rest unchanged."""
    return docs.filter(~_prediction_column(dictionaries, min_margin)["rejected"])


def _prediction_column(dictionaries: Mapping[str, bytes], min_margin: float) -> Column:
    predict = partial(_predict, dict(dictionaries), min_margin)
    return map_slices(
        predict, "text", "lang_pred string, score double, rejected boolean"
    )


def _normalize_text(text: str) -> bytes:
    return text.lower().encode().translate(None, PUNCTUATION_AND_DIGITS)


def _build_compressor(content: bytes) -> zstandard.ZstdCompressor:
    """Build a compressor tuned for short, single-word matches and minimal framing overhead."""
    params = zstandard.ZstdCompressionParameters(
        format=zstandard.FORMAT_ZSTD1_MAGICLESS,
        strategy=zstandard.STRATEGY_LAZY,
        window_log=20,
        hash_log=16,
        chain_log=16,
        search_log=2,
        min_match=5,
        write_content_size=False,
    )
    dictionary = zstandard.ZstdCompressionDict(
        content, dict_type=zstandard.DICT_TYPE_RAWCONTENT
    )
    dictionary.precompute_compress(compression_params=params)
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=params)


def _predict(
    dictionaries: Mapping[str, bytes], min_margin: float, texts: pa.Array
) -> pa.Array:
    compressors = {
        language: _build_compressor(content)
        for language, content in dictionaries.items()
    }
    baseline_compressor = _build_compressor(b"")

    def predict(text: str | None) -> tuple[str, float, bool]:
        if not (text and compressors and LETTER_PATTERN.search(text)):
            return UNDETERMINED, 0.0, True
        data = _normalize_text(text)
        chunks = [
            data[start : start + CHUNK_BYTES]
            for start in range(0, len(data), CHUNK_BYTES)
        ]
        sizes = {
            language: sum(map(len, map(compressor.compress, chunks)))
            for language, compressor in compressors.items()
        }
        best_language = min(sorted(sizes), key=sizes.get)
        best_size = sizes.pop(best_language)
        second_best_size = min(
            [*sizes.values(), sum(map(len, map(baseline_compressor.compress, chunks)))]
        )
        margin = max(0.0, 1 - best_size / second_best_size)
        return best_language, margin, margin < min_margin

    return pa.array(map(predict, texts.to_pylist()), PREDICTION_TYPE)
