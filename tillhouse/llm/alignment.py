"""Longest common subsequence (LCS) of two lists of lines, in linear space (Hirschberg, 1975)."""

from collections.abc import Sequence

import numpy as np


def shared_lines(left_lines: Sequence[str], right_lines: Sequence[str]) -> set[int]:
    """Return the indices in `left_lines` of a longest common subsequence with `right_lines`."""
    common = set(left_lines).intersection(right_lines)
    line_ids = {line: line_id for line_id, line in enumerate(common)}
    positions = [index for index, line in enumerate(left_lines) if line in common]
    left, right = (
        np.array([line_ids[line] for line in lines if line in common])
        for lines in (left_lines, right_lines)
    )
    return {positions[index] for index in _align(left, right, 0)}


def _align(left: np.ndarray, right: np.ndarray, offset: int) -> list[int]:
    if not len(left) or not len(right):
        return []
    if np.array_equal(left, right):
        return list(range(offset, offset + len(left)))
    if len(left) == 1:
        return [offset] if left[0] in right else []
    middle = len(left) // 2
    split = (
        _lcs_lengths(left[:middle], right)
        + _lcs_lengths(left[middle:][::-1], right[::-1])[::-1]
    ).argmax()
    return _align(left[:middle], right[:split], offset) + _align(
        left[middle:], right[split:], offset + middle
    )


def _lcs_lengths(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the LCS length between `left` and each prefix of `right`."""
    lengths = np.zeros(len(right) + 1, np.int32)
    for line_id in left:
        lengths[1:] = np.maximum.accumulate(
            np.where(right == line_id, lengths[:-1] + 1, lengths[1:])
        )
    return lengths
