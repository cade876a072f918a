"""SentencePiece encoding and decoding using a lattice built with DataFrame joins.

Each distinct word in the corpus is exploded into substrings, which are joined to the piece table.
The matches are grouped by word, and a higher-order ``aggregate`` runs Viterbi over them.

For a unigram model, the best path has the highest total score. BPE scores are only ranks, so an
edge's cost is the list of merges that build its piece, and paths are compared by their sorted
merges. The best path applies the earliest merges, which matches standard BPE.

The ``aggregate`` copies whole paths, so its runtime is quadratic in word length. The rare long
words go through a Python implementation of the same Viterbi search that uses back-pointers.
"""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from itertools import pairwise
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from returnscope.llm.batches import (
    TOKEN_TYPE,
    TokenizedTexts,
    binary_array,
    hash_words,
    limit_arrow_batch_size,
    map_texts,
    release_memory,
    slice_by_bytes,
    utf8_bytes,
)
from returnscope.llm.corpus import ID, TEXT, store, unique_column_name, text_or_empty
from returnscope.llm.expressions import let, extract_matches, array_indices
from returnscope.llm.vocabulary import SPACE_MARK, PieceVocabulary
from returnscope.operators.frames import create_local_df
from returnscope.operators.skew import join_lookup

# Maximum word size for the join-based lattice. Longer words are segmented with back-pointers.
MAX_WORD_BYTES = 1024

_WORDS_PER_TASK = 25_000
_COMPRESSED_SLICE_BYTES = 2**20

# A path is a single sorted array of longs because Spark copies the accumulator at every step. It
# holds the path's cost followed by its pieces. A merge is encoded as
# rank * _RANK_UNIT + position * _POSITION_UNIT, a log-probability as an integer scaled by
# _LOG_PROB_SCALE, and a piece as _PIECE_UNIT + position * _POSITION_UNIT + id.
_POSITION_UNIT = 2**24
_RANK_UNIT = 2**36
_PIECE_UNIT = 2**62
_LOG_PROB_SCALE = 2**32
_NO_ID = _POSITION_UNIT - 1


def encode(
    documents: DataFrame, vocabulary: PieceVocabulary, max_broadcast_words: int = 2**19
) -> DataFrame:
    """Replace the ``text`` column with ``token_ids``, stored as bytes of ``TOKEN_TYPE``.

    The ids match SentencePiece's output. Null and empty texts produce no ids, and duplicate rows
    are preserved. The ids of at most ``max_broadcast_words`` frequent words are broadcast. The
    remaining words are looked up with a join, which avoids skew because each of them is rare.
    """
    limit_arrow_batch_size(documents.sparkSession)
    splitter = _WordSplitter.of(vocabulary)
    texts_df = documents.select(text_or_empty().alias(TEXT))
    partial_counts_df = texts_df.mapInArrow(
        splitter.count_words, "word string, count long"
    )
    counts_df = store(
        partial_counts_df.groupBy("word").agg(F.sum("count").alias("count"))
    )
    lexicon_df = store(segment_words(counts_df, vocabulary))
    is_common = F.col("count") >= _min_frequency_threshold(
        counts_df, max_broadcast_words
    )
    common_words = lexicon_df.where(is_common).select("word", "ids").toArrow()
    common_words = common_words.append_column(
        "hash", [hash_words(common_words["word"].combine_chunks())]
    )
    broadcast_words = documents.sparkSession.sparkContext.broadcast(
        common_words.sort_by("hash")
    )

    def lookup_common_words(words: pa.Array) -> pa.Table:
        """Return all broadcast rows that match ``words``, possibly with some false positives."""
        indices = np.searchsorted(
            broadcast_words.value["hash"].to_numpy(), np.sort(hash_words(words))
        )
        return broadcast_words.value.select(["word", "ids"]).take(
            indices[indices < len(broadcast_words.value)]
        )

    def extract_rare_words(texts: pa.Array) -> pa.Array:
        words = splitter.split(texts)
        is_broadcast = pc.is_in(
            words.distinct, lookup_common_words(words.distinct)["word"]
        )
        rare_indices = np.flatnonzero(
            ~is_broadcast.to_numpy(zero_copy_only=False)[words.codes]
        )
        offsets = np.searchsorted(rare_indices, words.offsets)
        return pa.ListArray.from_arrays(
            offsets, words.distinct.take(words.codes[rare_indices])
        )

    def encode_batches(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        for compressed, rare_entries in batches:
            for chunk in slice_by_bytes(compressed, _COMPRESSED_SLICE_BYTES):
                texts = _decompress(compressed[chunk])
                for subchunk in slice_by_bytes(texts):
                    words = splitter.split(texts[subchunk])
                    lookup = lookup_common_words(words.distinct)
                    rare_lookup = pa.table(
                        rare_entries[chunk][subchunk].flatten().flatten(),
                        lookup.column_names,
                    )
                    lookup = pa.concat_tables([lookup, rare_lookup.cast(lookup.schema)])
                    ids_by_word = lookup["ids"].take(
                        pc.index_in(words.distinct, lookup["word"])
                    )
                    ids = words.expand(ids_by_word.combine_chunks())
                    yield binary_array(
                        ids.values.to_numpy().astype(TOKEN_TYPE), ids.offsets
                    )
        release_memory()

    join_key = unique_column_name(documents, "_document")
    rare_words_col = unique_column_name(documents, "_rare_words")
    keyed_df = documents.withColumn(join_key, F.xxhash64(ID, TEXT))
    rare_words = F.array_distinct(
        map_texts(F.col(TEXT), lambda: extract_rare_words, "array<string>")
    )
    rare_words_df = keyed_df.select(join_key, F.explode(rare_words).alias("word"))
    rare_entries = F.collect_set(F.struct("word", "ids")).alias(rare_words_col)
    rare_lookup_df = store(
        rare_words_df.join(lexicon_df.where(~is_common), "word")
        .groupBy(join_key)
        .agg(rare_entries)
    )
    # Compress texts before the shuffle: they end up a third smaller than with its codec alone.
    compressed_df = keyed_df.withColumn(
        TEXT, map_texts(F.col(TEXT), lambda: _compress, "binary")
    )
    token_ids = F.arrow_udf(encode_batches, "binary")(TEXT, rare_words_col)
    encoded_df = compressed_df.join(rare_lookup_df, join_key, "left").withColumn(
        "token_ids", token_ids
    )
    return encoded_df.drop(join_key, rare_words_col, TEXT)


def decode(token_ids: Column, vocabulary: PieceVocabulary) -> Column:
    """Decode token ids in the binary format produced by ``encode``. Null is treated as empty.

    Control ids produce no text, invalid byte sequences become U+FFFD, and out-of-vocabulary ids
    raise an error. As in SentencePiece, U+2581 in the original text decodes to a space.
    """
    surfaces = pa.array(vocabulary.surfaces, pa.binary())
    # Flag ids with a leading space. At the start of a text, this is the prefix added by encoding.
    has_leading_space = np.zeros(len(surfaces), bool)
    has_leading_space[
        [piece.id for piece in vocabulary.pieces if piece.text.startswith(" ")]
    ] = True

    def decode_chunk(encoded: pa.Array) -> pa.Array:
        data, byte_offsets = utf8_bytes(encoded)
        ids = data.view(TOKEN_TYPE)
        text_bytes, piece_starts = utf8_bytes(surfaces.take(ids))
        text_offsets = piece_starts[byte_offsets // TOKEN_TYPE.itemsize]
        first_pieces = np.searchsorted(piece_starts, text_offsets[:-1], "right") - 1
        starts = (
            text_offsets[:-1] + np.append(has_leading_space[ids], False)[first_pieces]
        )
        texts = (
            str(text_bytes[start:end], errors="replace")
            for start, end in zip(starts, text_offsets[1:])
        )
        return pa.array(texts, pa.string())

    def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            encoded = batch.cast(pa.binary()).fill_null(b"")
            yield from (
                decode_chunk(encoded[chunk]) for chunk in slice_by_bytes(encoded)
            )

    return F.arrow_udf(decode_batches, "string")(token_ids)


def segment_words(words: DataFrame, vocabulary: PieceVocabulary) -> DataFrame:
    """Add an ``ids`` column with the best segmentation of each distinct, non-empty ``word``.

    ``words`` must have ``word`` and ``count`` columns. Unknown characters use byte fallback.
    """
    spark = words.sparkSession
    max_piece_length = max(len(piece.text) for piece in vocabulary.pieces)
    codes = _piece_codes(vocabulary)
    is_bpe = _has_merge_ranks(vocabulary)
    is_long = F.octet_length("word") > MAX_WORD_BYTES
    num_words, num_long_words = words.select(F.count("*"), F.count_if(is_long)).first()
    # Partition by word up front so that grouping the edges needs no further shuffle.
    num_partitions = max(
        spark.sparkContext.defaultParallelism, num_words // _WORDS_PER_TASK
    )
    short_df, long_df = (
        words.where(condition).repartition(num_partitions, "word")
        for condition in (~is_long, is_long)
    )
    end_positions_df = short_df.select(
        "word", "count", F.explode(F.sequence(F.lit(1), F.length("word"))).alias("end")
    )
    sizes = F.explode(F.sequence(F.lit(1), F.least("end", F.lit(max_piece_length))))
    substrings_df = end_positions_df.withColumn("size", sizes).withColumn(
        "piece", F.substr("word", F.col("end") - F.col("size") + 1, "size")
    )
    pieces_df = store(
        create_local_df(spark, codes.items(), "piece string, codes array<long>")
    )
    joined_df = join_lookup(substrings_df, pieces_df, "piece")
    edge = F.struct(
        (F.col("end") * _RANK_UNIT + F.col("size").cast("long") * _POSITION_UNIT).alias(
            "turn"
        ),
        (F.col("size") - 1).alias("back"),
        ((F.col("end") - F.col("size")).cast("long") * _POSITION_UNIT).alias("place"),
        F.coalesce("codes", F.array(F.lit(_PIECE_UNIT + _NO_ID))).alias("codes"),
    )
    edges_df = joined_df.where("codes IS NOT NULL OR size = 1").withColumn("edge", edge)
    lattices_df = edges_df.groupBy("word", "count").agg(
        F.collect_list("edge").alias("edges")
    )
    path = _viterbi_path(F.col("edges"), is_bpe)
    segmented_df = lattices_df.select(
        "word", "count", _path_to_ids(path, F.col("word"), vocabulary).alias("ids")
    )
    if not num_long_words:
        return segmented_df
    first_byte_id = vocabulary.first_byte_id

    def encode_long_words(batch: pa.Array) -> pa.Array:
        ids = [
            _viterbi_encode_word(word, codes, is_bpe, first_byte_id)
            for word in batch.to_pylist()
        ]
        return pa.array(ids, pa.list_(pa.int32()))

    long_word_ids = map_texts(F.col("word"), lambda: encode_long_words, "array<int>")
    return segmented_df.union(long_df.select("word", "count", long_word_ids))


def _has_merge_ranks(vocabulary: PieceVocabulary) -> bool:
    """Return whether the scores are BPE merge ranks rather than log-probabilities."""
    return all(float(piece.score).is_integer() for piece in vocabulary.pieces)


def _piece_codes(vocabulary: PieceVocabulary) -> dict[str, list[int]]:
    """Map each piece the model can produce to its encoded single-piece path."""
    if _has_merge_ranks(vocabulary):
        _, dense_ranks = np.unique(
            [-piece.score for piece in vocabulary.pieces], return_inverse=True
        )
        ranks = dict(
            zip(
                (piece.text for piece in vocabulary.pieces),
                dense_ranks.tolist(),
                strict=True,
            )
        )
        piece_merges = (
            (piece, _bpe_merge_codes(piece.text, ranks)) for piece in vocabulary.pieces
        )
        costs = (
            (piece, merges)
            for piece, merges in piece_merges
            if len(merges) == len(piece.text) - 1
        )
    else:
        costs = (
            (piece, [int(-piece.score * _LOG_PROB_SCALE)])
            for piece in vocabulary.pieces
        )
    return {piece.text: [*cost, _PIECE_UNIT + piece.id] for piece, cost in costs}


def _bpe_merge_codes(piece: str, ranks: dict[str, int]) -> list[int]:
    """Return the BPE merges within a piece, encoded to sort by rank and then by position."""
    boundaries = list(range(len(piece) + 1))
    merges = []
    while True:
        pairs = (piece[start:end] for start, end in zip(boundaries, boundaries[2:]))
        candidates = [
            (ranks[text], index) for index, text in enumerate(pairs) if text in ranks
        ]
        if not candidates:
            return merges
        rank, index = min(candidates)
        merges.append(rank * _RANK_UNIT + boundaries[index] * _POSITION_UNIT)
        del boundaries[index + 1]


def _viterbi_path(edges: Column, is_bpe: bool) -> Column:
    """Find the best path through the lattice with the Viterbi algorithm.

    The accumulator holds the best paths to the last few positions, most recent first.
    """

    def concat_arrays(*arrays: Column) -> Column:
        return F.flatten(F.array(*arrays))

    def extend_path(paths: Column, edge: Column) -> Column:
        prefix, codes = paths[edge["back"]], edge["codes"]
        with_piece = F.array_append(prefix, F.element_at(codes, -1) + edge["place"])
        if is_bpe:
            merged = F.sort_array(
                concat_arrays(prefix, F.transform(codes, lambda c: c + edge["place"]))
            )
        else:
            merged = concat_arrays(
                F.array(prefix[0] + codes[0]), F.slice(with_piece, 2, F.size(prefix))
            )
        return F.when(F.size(codes) == 1, with_piece).otherwise(merged)

    def find_best_path(sort_keys: Column, max_lookback: Column) -> Column:
        def update_paths(paths: Column, incoming_edges: Column) -> Column:
            candidates = F.transform(
                incoming_edges, lambda edge: extend_path(paths, edge)
            )
            return concat_arrays(
                F.array(F.array_min(candidates)), F.slice(paths, 1, max_lookback)
            )

        def group_by_end(sorted_edges: Column, group_starts: Column) -> Column:
            def get_incoming_edges(group_start: Column, group_index: Column) -> Column:
                next_start = F.coalesce(
                    F.get(group_starts, group_index + 1), F.size(sorted_edges)
                )
                return F.slice(sorted_edges, group_start + 1, next_start - group_start)

            return F.transform(group_starts, get_incoming_edges)

        # Edges are sorted by end position and size, so a single-character edge starts each group.
        edge_groups = let(
            F.transform(
                sort_keys, lambda key: edges[(key % _POSITION_UNIT).cast("int")]
            ),
            lambda sorted_edges: let(
                F.filter(
                    array_indices(sorted_edges),
                    lambda index: sorted_edges[index]["back"] == 0,
                ),
                lambda group_starts: group_by_end(sorted_edges, group_starts),
            ),
        )
        return F.aggregate(
            edge_groups, F.array(F.array(F.lit(0).cast("long"))), update_paths
        )[0]

    sort_keys = F.sort_array(
        F.transform(edges, lambda edge, index: edge["turn"] + index)
    )
    return let(
        F.array_max(edges["back"]),
        lambda max_lookback: find_best_path(sort_keys, max_lookback),
    )


def _path_to_ids(path: Column, word: Column, vocabulary: PieceVocabulary) -> Column:
    """Convert a path to token ids, using byte fallback for unknown characters."""

    def code_to_ids(code: Column) -> Column:
        character = F.substr(
            word, (code % _RANK_UNIT / _POSITION_UNIT).cast("int") + 1, F.lit(1)
        )
        byte_ids = F.transform(
            extract_matches(F.hex(character), ".."),
            lambda byte: F.conv(byte, 16, 10).cast("int") + vocabulary.first_byte_id,
        )
        piece_id = (code % _POSITION_UNIT).cast("int")
        return F.when(piece_id == _NO_ID, byte_ids).otherwise(F.array(piece_id))

    return F.flatten(
        F.transform(F.filter(path, lambda code: code >= _PIECE_UNIT), code_to_ids)
    )


def _viterbi_encode_word(
    word: str, codes: Mapping[str, list[int]], is_bpe: bool, first_byte_id: int
) -> list[int]:
    """Encode a word of any length using Viterbi with back-pointers."""
    max_piece_length = max(map(len, codes))
    # For each position, track the start of the best path's last piece and the path's total cost.
    backpointers, path_costs = [0], [0]

    def get_costs(start: int, end: int) -> list[int]:
        return codes.get(word[start:end], [])[:-1]

    def get_merges(start: int, end: int) -> list[tuple[int, int]]:
        return [
            (code // _RANK_UNIT, start + code % _RANK_UNIT // _POSITION_UNIT)
            for code in get_costs(start, end)
        ]

    def is_better_path(candidate: int, current: int, end: int) -> bool:
        if not is_bpe:
            return path_costs[candidate] + sum(get_costs(candidate, end)) < path_costs[
                current
            ] + sum(get_costs(current, end))
        # Only merges after the two paths diverge affect the comparison.
        candidate_merges = get_merges(candidate, end)
        current_merges = get_merges(current, end)
        while candidate != current:
            if candidate > current:
                candidate_merges += get_merges(backpointers[candidate], candidate)
                candidate = backpointers[candidate]
            else:
                current_merges += get_merges(backpointers[current], current)
                current = backpointers[current]
        return [*sorted(candidate_merges), (_PIECE_UNIT, 0)] < [
            *sorted(current_merges),
            (_PIECE_UNIT, 0),
        ]

    for end in range(1, len(word) + 1):
        best_start = end - 1
        for start in range(max(end - max_piece_length, 0), end - 1):
            if word[start:end] in codes and is_better_path(start, best_start, end):
                best_start = start
        backpointers.append(best_start)
        if not is_bpe:
            path_costs.append(path_costs[best_start] + sum(get_costs(best_start, end)))

    ids, end = [], len(word)
    while end:
        piece, end = word[backpointers[end] : end], backpointers[end]
        if piece in codes:
            ids.append(codes[piece][-1] - _PIECE_UNIT)
        else:
            ids.extend(first_byte_id + byte for byte in reversed(piece.encode()))
    return ids[::-1]


def _min_frequency_threshold(counts: DataFrame, max_words: int) -> int:
    """Return the smallest power-of-two frequency threshold that at most ``max_words`` words meet.

    A word longer than ``MAX_WORD_BYTES`` counts as several words, in proportion to its size.
    """
    weighted_count = F.sum(F.ceil(F.octet_length("word") / MAX_WORD_BYTES))
    histogram = (
        counts.groupBy(F.length(F.bin("count")).alias("digits"))
        .agg(weighted_count)
        .collect()
    )
    num_words = 0
    for bit_length, count in sorted(histogram, reverse=True):
        num_words += count
        if num_words > max_words:
            return 2**bit_length
    return 1


@dataclass(frozen=True)
class _WordSplitter:
    """Splits texts into words at boundaries that no vocabulary piece can span.

    ``separates`` flags which pairs of adjacent bytes form a boundary. Boundaries occur before most
    spaces and also between letters and punctuation, which yields far fewer distinct words.
    """

    separates: np.ndarray

    @classmethod
    def of(cls, vocabulary: PieceVocabulary) -> Self:
        is_boundary = np.tile(_is_utf8_start_byte(np.arange(256)), (256, 1))
        for pair in {
            p for piece in vocabulary.pieces for p in pairwise(piece.text.encode())
        }:
            is_boundary[pair] = False
        return cls(is_boundary.ravel())

    def split(self, texts: pa.Array) -> TokenizedTexts:
        """Split texts into words after prepending a space to each non-empty text."""
        prefix = pc.if_else(pc.equal(texts, ""), "", " ")
        prefixed = pc.binary_join_element_wise(
            prefix, pc.replace_substring(texts, SPACE_MARK, " "), ""
        )
        data, text_starts = utf8_bytes(prefixed)
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = self.separates[data[:-1].astype(np.uint16) << 8 | data[1:]]
        is_boundary[text_starts] = True
        offsets = np.flatnonzero(is_boundary).astype(np.int32)
        words = pa.StringArray.from_buffers(
            len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(data)
        )
        return TokenizedTexts.of(words, np.searchsorted(offsets, text_starts))

    def count_words(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Yield partial word counts for each chunk of texts."""
        for batch in batches:
            texts = batch[TEXT].cast(pa.string())
            for chunk in slice_by_bytes(texts):
                words = self.split(texts[chunk])
                yield pa.record_batch(
                    {"word": words.distinct, "count": np.bincount(words.codes)}
                )
        release_memory()


def _is_utf8_start_byte(data: np.ndarray) -> np.ndarray:
    return data & 0xC0 != 0x80


def _compress(texts: pa.Array) -> pa.Array:
    encoded = texts.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return pa.array(map(zstandard.ZstdCompressor().compress, encoded), pa.binary())


def _decompress(compressed: pa.Array) -> pa.Array:
    texts = map(
        zstandard.ZstdDecompressor().decompress,
        compressed.to_numpy(zero_copy_only=False),
    )
    return pa.array(texts, pa.binary()).view(pa.string())
