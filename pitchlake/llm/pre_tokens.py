"""Pre-tokenization for byte-pair encoding (BPE). Merges never cross pre-token boundaries."""

import pyarrow as pa
import pyarrow.compute as pc
import regex

# The published pre-tokenization pattern for the 50k byte-level BPE vocabularies.
PRE_TOKEN_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Hex code points of the letters and numbers assigned after Unicode 16. The `regex` package recognizes them, but
# tiktoken uses Unicode 16 and treats them as neither letters nor numbers.
POST_UNICODE_16_LETTERS = """
    558 58B-58C 88F C5C CDC 208F 209D-209F A7CE-A7CF A7D2 A7D4 A7DD A7E2 A7F1 AB6C-AB6D 107BB-107BF 10940-10959
    10EC5-10EC7 10ED9-10EEE 11B0A 11DB0-11DDB 11DF1 16EA0-16EB8 16EBB-16ED3 16FF2-16FF3 187F8-187FF 18CD6-18CDA
    18D09-18D20 18D80-18DF2 18E00-19191 191A0-191D2 1B123-1B128 1B168 1D6A6 1DF1F-1DF24 1DF2B-1DF81 1DF90-1DF96
    1DFCD-1DFFF 1E6C0-1E6DE 1E6E0-1E6E2 1E6E4-1E6E5 1E6E7-1E6ED 1E6F0-1E6F4 1E6FE-1E6FF 2B73A-2B73F 2B81E
    2CEA2-2CEAD 323B0-33479 3D000-3FC3F
"""
POST_UNICODE_16_NUMBERS = "11DE0-11DE9 1246F 12475-1247F 12550-12686 16FF4-16FF6"

POST_UNICODE_16_CHAR_CLASS = (
    "["
    + regex.sub(
        r"\s*(\w+)",
        lambda match: chr(int(match[1], 16)),
        POST_UNICODE_16_LETTERS + POST_UNICODE_16_NUMBERS,
    )
    + "]"
)
UNICODE_16_PRE_TOKEN_PATTERN = "(?V1)" + regex.sub(
    r"\\p\{[LN]\}",
    lambda match: f"[{match[0]}--{POST_UNICODE_16_CHAR_CLASS}]",
    PRE_TOKEN_PATTERN,
)

# Python strings have a large memory overhead, so split words in batches of this size.
WORDS_AT_ONCE = 2**9


def pre_tokenize(words: pa.StringArray) -> pa.ListArray:
    """Split each string into pre-tokens, using the Unicode 16 definitions of letters and numbers."""
    # The patterns are equivalent when there are no post-Unicode 16 characters, and the plain one is faster.
    has_post_unicode_16 = pc.any(
        pc.match_substring_regex(words, POST_UNICODE_16_CHAR_CLASS)
    ).as_py()
    split = regex.compile(
        UNICODE_16_PRE_TOKEN_PATTERN if has_post_unicode_16 else PRE_TOKEN_PATTERN
    ).findall
    batches = (
        words[start : start + WORDS_AT_ONCE].to_pylist()
        for start in range(0, len(words) + 1, WORDS_AT_ONCE)
    )
    return pa.concat_arrays(
        [pa.array(map(split, batch), pa.list_(pa.string())) for batch in batches]
    )
