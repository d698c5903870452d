"""Word tokenization, shingling and 64-bit hashing."""

import string

import numpy as np
from xxhash import xxh3_64_intdigest

PUNCTUATION_TO_SPACES = bytes.maketrans(
    string.punctuation.encode(), b" " * len(string.punctuation)
)

# 2**64 divided by the golden ratio: an odd multiplier with well-mixed bits.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def tokenize_on_whitespace(text: str) -> list[bytes]:
    """Split text on ASCII whitespace, lowercasing only A-Z."""
    return text.encode().lower().split()


def tokenize_without_punctuation(text: str) -> list[bytes]:
    """Split text on ASCII whitespace and punctuation, with full Unicode lowercasing."""
    return text.lower().encode().translate(PUNCTUATION_TO_SPACES).split()


def hash_words(words: list[bytes]) -> np.ndarray:
    """Return an unsigned 64-bit hash of each word."""
    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))


def build_shingle_set(words: list[bytes], width: int) -> set[bytes]:
    """Return the distinct shingles of `width` words. Shorter input yields one shingle, and empty input yields none."""
    return set(
        map(
            b" ".join,
            zip(*(words[offset:] for offset in range(min(width, len(words))))),
        )
    )


def hash_shingles(words: list[bytes], width: int) -> np.ndarray:
    """Return the hashes of the shingles that `build_shingle_set` produces, in ascending order."""
    word_hashes = hash_words(words)
    if not words:
        return word_hashes
    width = min(width, len(words))
    num_shingles = len(words) - width + 1
    shingle_hashes = np.zeros(num_shingles, np.uint64)
    for offset in range(width):
        shingle_hashes *= HASH_MULTIPLIER
        shingle_hashes += word_hashes[offset : offset + num_shingles]
    shingle_hashes.sort()
    return shingle_hashes[
        np.concatenate(([True], shingle_hashes[1:] != shingle_hashes[:-1]))
    ]
