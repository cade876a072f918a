"""Pure Python reference implementations of several operators."""

import re
from collections.abc import Callable, Sequence
from itertools import combinations


def split_words(text: str | None) -> list[str]:
    """Lowercase ASCII letters and split on ASCII whitespace."""
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return re.findall(r"[^\x20\x09-\x0D]+", lowercased)


def to_signed_long(bits: int) -> int:
    """Interpret ``bits`` as a signed 64-bit integer."""
    return (bits + 2**63) % 2**64 - 2**63


def compute_simhash(weighted_hashes: Sequence[tuple[int, int]]) -> int:
    """Compute the SimHash of (hash, weight) pairs, setting bits whose weighted sum is positive."""
    bit_sums = (
        sum(w if h >> bit & 1 else -w for h, w in weighted_hashes) for bit in range(64)
    )
    return to_signed_long(
        sum(1 << bit for bit, bit_sum in enumerate(bit_sums) if bit_sum > 0)
    )


def hamming_distance(left: int, right: int) -> int:
    return ((left ^ right) % 2**64).bit_count()


def find_component_ids(ids: Sequence, has_edge: Callable[[int, int], bool]) -> list:
    """Return the minimum non-null ID in the connected component of each index."""
    components = [{index} for index in range(len(ids))]
    for i, j in combinations(range(len(ids)), 2):
        if components[i] is not components[j] and has_edge(i, j):
            merged = components[i] | components[j]
            for index in merged:
                components[index] = merged
    return [
        min({ids[index] for index in component} - {None}, default=None)
        for component in components
    ]
