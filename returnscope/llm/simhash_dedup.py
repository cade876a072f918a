"""Near-duplicate document detection using SimHash and meet-in-the-middle ball hashing.

Two fingerprints are within Hamming distance r if and only if some bit-flipped variant is within
ceil(r/2) bits of one and floor(r/2) bits of the other. Each distinct fingerprint therefore emits
the variants in its half-radius Hamming ball. Fingerprints that share a variant become candidate
pairs, which are then verified.

A ball of radius 2 has 2,081 variants, so variants are not shuffled individually. They are
partitioned by cell, an XOR fold of the variant's bits. One (cell, fingerprint) row represents all
of that fingerprint's variants in that cell, and is expanded after the shuffle.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import combinations
from string import ascii_lowercase, ascii_uppercase
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from returnscope.llm.batches import lengths_to_offsets
from returnscope.llm.components import label_components
from returnscope.llm.corpus import ID, TEXT, store, unique_column_name, text_or_empty
from returnscope.llm.expressions import explode_with_lookahead, extract_matches
from returnscope.llm.fingerprints import (
    BITS,
    distance,
    aggregate_simhash_bits,
    split_texts,
)
from returnscope.operators.skew import join_lookup

_WORD = r"[^\x20\x09-\x0D]+"
# Target average number of variants per cell. A task expands one cell at a time.
_CELL_VARIANTS = 2**18


def fingerprint_shingles(
    documents: DataFrame, shingle_words: int = 3, keep: Sequence[str] = (ID,)
) -> DataFrame:
    """Return each row's ``keep`` columns and the SimHash of its XXH64-hashed word shingles.

    Only ASCII letters are lowercased, words are split on ASCII whitespace, and every occurrence
    of a shingle counts. A text with fewer than ``shingle_words`` words forms a single shingle.
    Null and blank texts get fingerprint 0.
    """
    text = text_or_empty()
    # ``lower`` is much faster than ``translate`` and is equivalent for ASCII-only text.
    lowercased = F.when(
        F.octet_length(text) == F.length(text), F.lower(text)
    ).otherwise(F.translate(text, ascii_uppercase, ascii_lowercase))
    tokenized = split_texts(documents, keep, extract_matches(lowercased, _WORD))
    exploded = tokenized.select(
        "*", explode_with_lookahead("words", range(shingle_words))
    )
    words = [F.col(f"word_{offset}") for offset in range(shingle_words)]
    is_shingle = F.when(F.col("place") == 0, words[0]).otherwise(words[-1]).isNotNull()
    return aggregate_simhash_bits(
        exploded, keep, is_shingle, F.xxhash64(F.concat_ws(" ", *words)), F.lit(1)
    )


def group_near_duplicates(
    documents: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Return the ``doc_id``, ``fingerprint`` and ``component_id`` of each document.

    Fingerprints within Hamming distance ``max_distance`` are connected, and ``component_id`` is
    the smallest ID in the connected component. Null and blank texts share fingerprint 0.
    Duplicate rows are preserved. ``component_id`` is null only if all IDs in the component are.
    """
    fingerprints = store(fingerprint_shingles(documents, shingle_words))
    components = _group_fingerprints(
        fingerprints, F.col(ID), max_distance
    ).withColumnRenamed("node", "fingerprint")
    labelled = join_lookup(fingerprints, components.drop("first_id"), "fingerprint")
    return labelled.select(ID, "fingerprint", "component_id")


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Deduplicate documents, keeping the full row with the smallest ID in each component.

    Components are defined as in ``group_near_duplicates``. Exactly one row per component is kept,
    even if IDs are duplicated or null. Null IDs sort last.
    """

    def build_row_key(content_hash: Column) -> Column:
        return F.struct(
            F.isnull(ID).alias("unnamed"), F.col(ID), content_hash.alias("content")
        )

    texts = documents.select(ID, TEXT, F.xxhash64(TEXT).alias("content"))
    fingerprints = store(
        fingerprint_shingles(texts, shingle_words, keep=[ID, "content"])
    )
    components = _group_fingerprints(
        fingerprints, build_row_key(F.col("content")), max_distance
    )
    key_col = unique_column_name(documents, "_row")
    rank_col = unique_column_name(documents, "_place")
    keys_to_keep = components.where("first_id = component_id").select(
        F.col("first_id").alias(key_col)
    )
    # Spark drops duplicate rows map-side before the window shuffle, and the join reuses that shuffle.
    row_number = F.row_number().over(Window.partitionBy(key_col).orderBy(F.lit(0)))
    ranked = documents.withColumn(key_col, build_row_key(F.xxhash64(TEXT))).withColumn(
        rank_col, row_number
    )
    return (
        ranked.where(F.col(rank_col) == 1)
        .join(keys_to_keep, key_col, "left_semi")
        .drop(key_col, rank_col)
    )


def find_near_duplicate_links(
    fingerprints: DataFrame, max_distance: int = 3
) -> DataFrame:
    """Return verified near-duplicate edges for a single-column DataFrame of distinct fingerprints.

    Fingerprints that share a variant are linked to one representative instead of pairwise. This
    gives the same connected components as linking all pairs within ``max_distance``, while
    keeping dense clusters cheap.
    """
    num_fingerprints = fingerprints.count()
    masks = _bit_flip_masks((max_distance + 1) // 2)
    width = max(1, (num_fingerprints * len(masks) // _CELL_VARIANTS).bit_length())
    probe_ball = _HammingBall.of(masks, width)
    build_ball = _HammingBall.of(_bit_flip_masks(max_distance // 2), width)

    def find_collisions(table: pa.Table) -> pa.Table:
        cell = np.uint64(table["cell"][0].as_py())
        centres = np.sort(table["centre"].to_numpy()).view(np.uint64)
        build_centres, build_variants = build_ball.variants_in(cell, centres)
        probe_centres, probe_variants = probe_ball.variants_in(cell, centres)
        match_indices = pc.index_in(probe_variants, pa.array(build_variants))
        pairs = pa.table(
            {
                "one": pa.array(probe_centres.view(np.int64)).filter(
                    match_indices.is_valid()
                ),
                "other": build_centres.view(np.int64)[
                    match_indices.drop_null().to_numpy()
                ],
            }
        )
        return pairs.filter(pc.not_equal(pairs["one"], pairs["other"]))

    centre = F.col("centre")
    chunks = (F.shiftrightunsigned(centre, shift) for shift in range(0, BITS, width))
    base_cell = reduce(lambda acc, chunk: acc.bitwiseXOR(chunk), chunks).bitwiseAND(
        2**width - 1
    )
    cell_offsets = F.explode(F.lit(np.unique(probe_ball.moves).astype(np.int64)))
    exploded = (
        fingerprints.toDF("centre")
        .withColumn("home", base_cell)
        .withColumn("move", cell_offsets)
    )
    cell_members = exploded.select(
        F.col("home").bitwiseXOR(F.col("move")).alias("cell"), centre
    )
    candidates = cell_members.groupBy("cell").applyInArrow(
        find_collisions, "one long, other long"
    )
    return candidates.distinct().where(
        distance(F.col("one"), F.col("other")) <= max_distance
    )


def _group_fingerprints(
    fingerprints: DataFrame, name: Column, max_distance: int
) -> DataFrame:
    """Assign each distinct fingerprint (``node``) to a connected component.

    ``first_id`` is the minimum ``name`` per fingerprint, and ``component_id`` is the minimum per
    component.
    """
    grouped = fingerprints.groupBy(F.col("fingerprint").alias("node"))
    nodes = store(grouped.agg(F.min(name).alias("first_id")))
    return store(
        label_components(
            nodes, find_near_duplicate_links(nodes.select("node"), max_distance)
        )
    )


def _bit_flip_masks(radius: int) -> np.ndarray:
    """Return all bitmasks with at most ``radius`` bits set."""
    bits = [1 << bit for bit in range(BITS)]
    masks = (
        sum(subset) for size in range(radius + 1) for subset in combinations(bits, size)
    )
    return np.fromiter(masks, np.uint64)


def _xor_fold(values: np.ndarray, width: int) -> np.ndarray:
    chunks = [values >> np.uint64(shift) for shift in range(0, BITS, width)]
    return np.bitwise_xor.reduce(chunks) & np.uint64(2**width - 1)


@dataclass(frozen=True)
class _HammingBall:
    """The bit-flip masks of a Hamming ball, sorted by their XOR cell offsets (``moves``)."""

    flips: np.ndarray
    moves: np.ndarray
    width: int

    @classmethod
    def of(cls, masks: np.ndarray, width: int) -> Self:
        masks = masks[np.argsort(_xor_fold(masks, width))]
        return cls(masks, _xor_fold(masks, width), width)

    def variants_in(
        self, cell: np.uint64, centres: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return parallel arrays of centres and variants, one entry per variant in ``cell``."""
        cell_offsets = _xor_fold(centres, self.width) ^ cell
        mask_starts = np.searchsorted(self.moves, cell_offsets, "left")
        counts = np.searchsorted(self.moves, cell_offsets, "right") - mask_starts
        offsets = lengths_to_offsets(counts)
        mask_indices = np.repeat(mask_starts - offsets[:-1], counts) + np.arange(
            offsets[-1]
        )
        repeated_centres = np.repeat(centres, counts)
        return repeated_centres, repeated_centres ^ self.flips[mask_indices]
