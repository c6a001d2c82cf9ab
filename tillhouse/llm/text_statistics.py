"""Language-agnostic document statistics for text quality filtering."""

import math
import string
from itertools import count

import numpy as np

_BYTE_CLASSES = {
    "lower_case": string.ascii_lowercase.encode(),
    "upper_case": string.ascii_uppercase.encode(),
    "digits": string.digits.encode(),
    "spaces": string.whitespace.encode(),
    "stops": b".",
    "pauses": b",;:",
    "exclamations": b"!?",
    "separators": b"|/\\_=-",
    "symbols": b"#$%&*+<>@[]^`{}~",
    "beyond_ascii": bytes(range(128, 256)),
}
_BYTE_CLASS_MATRIX = np.array(
    [[byte in members for byte in range(256)] for members in _BYTE_CLASSES.values()],
    np.int64,
)
_SENTENCE_ENDS = tuple(mark.encode() for mark in '.!?"”。')
# Odd multiplier for combining word ids into n-gram hashes.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

STATISTICS = (
    "log_bytes",
    "byte_entropy",
    *_BYTE_CLASSES,
    "log_words",
    "mean_word_length",
    "word_length_spread",
    "short_words",
    "distinct_words",
    "commonest_word",
    "doubled_words",
    "distinct_pairs",
    "distinct_phrases",
    "log_lines",
    "log_words_per_line",
    "distinct_lines",
    "finished_lines",
)


def text_statistics(text: bytes) -> list[float]:
    """Compute the `STATISTICS` of UTF-8 text, most of which are ratios. Returns all zeros if it has no words."""
    words = text.lower().split()
    if not words:
        return [0.0] * len(STATISTICS)
    return [
        *_byte_statistics(text),
        *_word_statistics(words),
        *_line_statistics(text, len(words)),
    ]


def _byte_statistics(text: bytes) -> list[float]:
    counts = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    frequencies = counts[counts > 0] / len(text)
    return [
        math.log(len(text)),
        -(frequencies * np.log2(frequencies)).sum(),
        *(_BYTE_CLASS_MATRIX @ counts / len(text)),
    ]


def _word_statistics(words: list[bytes]) -> list[float]:
    word_to_id: dict[bytes, int] = {}
    word_ids = np.fromiter(
        map(word_to_id.setdefault, words, count()), np.int64, len(words)
    )
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    unigrams = word_ids.view(np.uint64)
    bigrams = unigrams[:-1] * _HASH_MULTIPLIER + unigrams[1:]
    four_grams = bigrams[:-2] * _HASH_MULTIPLIER * _HASH_MULTIPLIER + bigrams[2:]
    return [
        math.log(len(words)),
        lengths.mean(),
        lengths.std(),
        np.count_nonzero(lengths <= 3) / len(words),
        len(word_to_id) / len(words),
        np.bincount(word_ids).max() / len(words),
        np.count_nonzero(word_ids[1:] == word_ids[:-1]) / len(words),
        _distinct_ratio(bigrams),
        _distinct_ratio(four_grams),
    ]


def _line_statistics(text: bytes, word_count: int) -> list[float]:
    lines = list(filter(None, map(bytes.strip, text.split(b"\n"))))
    punctuated_count = sum(line.endswith(_SENTENCE_ENDS) for line in lines)
    return [
        math.log(len(lines)),
        math.log(word_count / len(lines)),
        len(set(lines)) / len(lines),
        punctuated_count / len(lines),
    ]


def _distinct_ratio(values: np.ndarray) -> float:
    sorted_values = np.sort(values)
    return 1 - np.count_nonzero(sorted_values[1:] == sorted_values[:-1]) / max(
        len(values), 1
    )
