"""Pack tokenised documents into training sequences using minimum bin slack bin packing.

Each sequence starts with the longest remaining piece, and a bitset subset-sum over the available
lengths finds the best fill. Pieces of equal length are interchangeable, so the search only needs
a length histogram, which has at most ``capacity`` entries for any corpus. Spark then indexes the
pieces of each length and joins them to the packing plan to assign a sequence and offset.
"""

import json
import re
from collections import Counter
from collections.abc import Iterator, Mapping
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from returnscope.llm.batches import (
    TOKEN_TYPE,
    BatchFunction,
    WordCache,
    TokenizedTexts,
    binary_array,
    limit_arrow_batch_size,
    lengths_to_offsets,
    release_memory,
    slice_by_bytes,
)
from returnscope.llm.corpus import ID, TEXT, store, unique_column_name, text_or_empty
from returnscope.operators.frames import create_local_df

# The tokenizer stores a lot of metadata per token, so limit the input size of each call.
_ENCODED_BYTES = 2**13
_SHARDS_PER_TASK = 4
_MAX_SHARDS = 2**17

# Normalizer and pre-tokenizer config of a CLIP-style tokenizer. These steps split a plain word
# into two pre-tokens: its lowercased letters and its trailing punctuation.
_PRETOKEN_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_PRETOKENIZATION_STEPS = {
    "normalizer": {
        "type": "Sequence",
        "normalizers": [
            {"type": "NFC"},
            {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
            {"type": "Lowercase"},
        ],
    },
    "pre_tokenizer": {
        "type": "Sequence",
        "pretokenizers": [
            {
                "type": "Split",
                "pattern": {"Regex": _PRETOKEN_PATTERN},
                "behavior": "Removed",
                "invert": True,
            },
            {
                "type": "ByteLevel",
                "add_prefix_space": False,
                "trim_offsets": True,
                "use_regex": False,
            },
        ],
    },
}
_LETTER = "[A-Za-zÀ-ÖØ-öø-ÿ]"
_PUNCTUATION = "[.,;:!?]"
# Byte-to-Unicode mapping that byte-level models use for non-printable Latin-1 bytes.
_BYTE_LETTERS = {
    byte: 256 + n for n, byte in enumerate([*range(33), *range(127, 161), 173])
}


def tokenize_and_chunk(
    documents: DataFrame, tokenizer_path: str, capacity: int = 4096, eos_id: int = 1
) -> DataFrame:
    """Tokenise each text, append ``eos_id``, and split into pieces of at most ``capacity`` tokens.

    The output columns are ``doc_id``, ``piece`` (zero-based), ``start`` (token offset within the
    document), ``length`` and ``token_ids`` (bytes of ``TOKEN_TYPE``). Only a document's last piece
    can be shorter than ``capacity``. Null or empty text produces only ``eos_id``, and duplicate
    rows each produce their own pieces.
    """
    if capacity < 1:
        raise ValueError("A sequence must hold at least one token")
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = _build_encoder(tokenizer_json)
        for batch in batches:
            texts = batch[TEXT].cast(pa.string())
            for chunk in slice_by_bytes(texts):
                yield _build_piece_batch(
                    batch[ID][chunk], encode(texts[chunk]), capacity, eos_id
                )
        del encode
        release_memory()

    limit_arrow_batch_size(documents.sparkSession)
    texts_df = documents.select(ID, text_or_empty().alias(TEXT))
    id_type = texts_df.schema[ID].dataType.simpleString()
    schema = f"{ID} {id_type}, piece int, start long, length long, token_ids binary"
    return texts_df.mapInArrow(tokenize_batches, schema)


def pack_sequences(pieces_df: DataFrame, capacity: int = 4096) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to each row. ``length`` must be from 1 to ``capacity``.

    Sequences are numbered from 0 and filled from offset 0 without gaps. Every row, including
    duplicates, gets a unique position. Assignment among rows of equal length is arbitrary.
    """
    spark = pieces_df.sparkSession
    row_col, shard_col, placement_col = (
        unique_column_name(pieces_df, name) for name in ("_row", "_shard", "_place")
    )
    length_error = F.raise_error(F.lit(f"A length is null or outside 1 to {capacity}"))
    validated_length = F.when(
        F.col("length").between(1, capacity), F.col("length")
    ).otherwise(length_error)
    pieces_df = pieces_df.drop("sequence_id", "offset")
    pieces_df = store(
        pieces_df.withColumns(
            {row_col: F.monotonically_increasing_id(), "length": validated_length}
        )
    )
    length_counts = dict(pieces_df.groupBy("length").count().collect())

    # Shard frequent lengths to avoid skew. Cumulative offsets keep row numbers contiguous.
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows_per_shard = 1 + sum(length_counts.values()) // min(
        _SHARDS_PER_TASK * num_partitions, _MAX_SHARDS
    )
    shard_counts = (
        (length, 1 + count // rows_per_shard) for length, count in length_counts.items()
    )
    shard_counts_df = create_local_df(
        spark, shard_counts, f"length long, {shard_col} long"
    )
    sharded_df = pieces_df.join(F.broadcast(shard_counts_df), "length")
    sharded_df = sharded_df.withColumn(
        shard_col, F.pmod(F.xxhash64(row_col), F.col(shard_col))
    )
    running_count = F.sum("count").over(Window.partitionBy("length").orderBy(shard_col))
    shard_offsets_df = sharded_df.groupBy("length", shard_col).count()
    shard_offsets_df = shard_offsets_df.select(
        "length", shard_col, (running_count - F.col("count")).alias(placement_col)
    )
    index_in_shard = (
        F.row_number().over(Window.partitionBy("length", shard_col).orderBy(row_col))
        - 1
    )
    indexed_df = sharded_df.join(F.broadcast(shard_offsets_df), ["length", shard_col])
    indexed_df = indexed_df.withColumn(
        row_col, F.col(placement_col) + index_in_shard
    ).drop(placement_col, shard_col)

    schema = "length long, first long, last long, side_by_side long, sequence long, offset long"
    placements_df = create_local_df(
        spark, _plan_placements(length_counts, capacity), schema
    )
    placement = F.col(placement_col)
    join_condition = (F.col("length") == placement["length"]) & F.col(row_col).between(
        placement["first"], placement["last"]
    )
    index_in_range = F.col(row_col) - placement["first"]
    joined_df = indexed_df.join(
        F.broadcast(placements_df.select(F.struct("*").alias(placement_col))),
        join_condition,
    )
    return joined_df.withColumns(
        {
            "sequence_id": placement["sequence"]
            + F.call_function("div", index_in_range, placement["side_by_side"]),
            "offset": placement["offset"]
            + index_in_range % placement["side_by_side"] * placement["length"],
        }
    ).drop(row_col, placement_col)


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return the concatenated ``token_ids`` and piece start ``offsets`` per ``sequence_id``."""
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "token_ids")))
    token_ids = F.aggregate(
        sorted_pieces["token_ids"], F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    offsets = sorted_pieces["offset"].alias("offsets")
    return packed.groupBy("sequence_id").agg(token_ids.alias("token_ids"), offsets)


def minimum_slack_bins(
    length_counts: Mapping[int, int], capacity: int
) -> Iterator[tuple[Counter, int]]:
    """Yield each packing pattern (piece counts by length) and the number of bins that use it.

    A pattern stays optimal while enough pieces remain, so all its bins are allocated in one step.
    """
    remaining = {
        length: length_counts[length]
        for length in sorted(length_counts, reverse=True)
        if length_counts[length]
    }
    while remaining:
        max_length = next(iter(remaining))
        remaining[max_length] -= 1
        pattern = _best_subset_sum(remaining, capacity - max_length) + Counter(
            [max_length]
        )
        remaining[max_length] += 1
        num_bins = min(
            remaining[length] // copies for length, copies in pattern.items()
        )
        for length, copies in pattern.items():
            remaining[length] -= copies * num_bins
            if not remaining[length]:
                del remaining[length]
        yield pattern, num_bins


def _best_subset_sum(length_counts: Mapping[int, int], max_sum: int) -> Counter:
    """Return the combination of lengths with the largest sum not exceeding ``max_sum``.

    Bit n of ``reachable`` is set if the sum n is reachable. Lengths must be in descending order:
    trying short pieces last saves them for bins that nothing else can fill.
    """
    reachable = 1
    sum_mask = (2 << max_sum) - 1
    history = []
    for length, count in length_counts.items():
        if length > max_sum:
            continue
        for _ in range(min(count, max_sum // length)):
            history.append((length, reachable))
            reachable |= reachable << length & sum_mask
        if reachable >> max_sum:
            break
    selected = Counter()
    target = reachable.bit_length() - 1
    for length, prev_reachable in reversed(history):
        if not prev_reachable >> target & 1:
            selected[length] += 1
            target -= length
    return selected


def _plan_placements(
    length_counts: Mapping[int, int], capacity: int
) -> Iterator[tuple[int, ...]]:
    """Yield the piece index range and starting position for each length in each packing pattern."""
    assigned_counts, sequence_id = Counter(), 0
    for pattern, num_bins in minimum_slack_bins(length_counts, capacity):
        offset = 0
        for length, copies in sorted(pattern.items(), reverse=True):
            first_index = assigned_counts[length]
            assigned_counts[length] += copies * num_bins
            yield length, first_index, assigned_counts[
                length
            ] - 1, copies, sequence_id, offset
            offset += copies * length
        sequence_id += num_bins


def _build_encoder(tokenizer_json: str) -> BatchFunction:
    """Build a batch text encoder that caches ids per word if whitespace produces no tokens."""
    use_fast_path = _supports_fast_pretokenization(json.loads(tokenizer_json))
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode_text(text: str) -> list[int]:
        return tokenizer.encode(text, add_special_tokens=False).ids

    if encode_text(" a. \t\n\v\f\rb ") != encode_text("a.") + encode_text("b"):
        return lambda texts: pa.array(
            map(encode_text, texts.to_pylist()), pa.list_(pa.uint32())
        )

    def encode_words(words: pa.Array) -> pa.Array:
        ids, lengths = [], np.zeros(len(words), np.int64)
        for chunk in slice_by_bytes(words, _ENCODED_BYTES):
            chunk_words = words[chunk].to_numpy(zero_copy_only=False).tolist()
            encoding = tokenizer.encode(
                chunk_words, is_pretokenized=True, add_special_tokens=False
            )
            ids += encoding.ids
            lengths[chunk] = np.bincount(
                np.array(encoding.word_ids, np.int64), minlength=len(chunk_words)
            )
        return pa.ListArray.from_arrays(
            lengths_to_offsets(lengths), pa.array(ids, pa.uint32())
        )

    cached_encoder = WordCache(encode_words)
    if use_fast_path:
        cached_encoder = _build_plain_word_encoder(tokenizer, cached_encoder)

    def encode(texts: pa.Array) -> pa.Array:
        words = TokenizedTexts.between_spaces(texts)
        return words.expand(cached_encoder(words.distinct))

    return encode


def _supports_fast_pretokenization(config: Mapping) -> bool:
    """Check that ``_PRETOKENIZATION_STEPS`` match and no added token can occur in a plain word."""
    return all(
        config.get(name) == steps for name, steps in _PRETOKENIZATION_STEPS.items()
    ) and not any(
        token["normalized"]
        or re.fullmatch(f"{_LETTER}*{_PUNCTUATION}*", token["content"])
        for token in config.get("added_tokens", ())
    )


def _build_plain_word_encoder(
    tokenizer: Tokenizer, fallback_encoder: BatchFunction
) -> BatchFunction:
    """Build a word encoder that pre-tokenises plain words in Arrow and calls the model directly.

    This skips the tokenizer's character offset tracking, which dominates its runtime. All other
    words go through ``fallback_encoder``.
    """
    tokenize = tokenizer.model.tokenize

    def encode_pretoken(pretoken: str) -> list[int]:
        byte_level_text = (
            pretoken
            if pretoken.isascii()
            else pretoken.encode().decode("latin-1").translate(_BYTE_LETTERS)
        )
        return [token.id for token in tokenize(byte_level_text)]

    def encode_pretokens(pretokens: pa.Array) -> pa.Array:
        return pa.array(
            map(encode_pretoken, pretokens.to_numpy(zero_copy_only=False)),
            pa.list_(pa.uint32()),
        )

    cached_encoder = WordCache(encode_pretokens)

    def encode(words: pa.Array) -> pa.Array:
        matches = pc.match_substring_regex(words, f"^{_LETTER}+{_PUNCTUATION}*$")
        is_plain = matches.to_numpy(zero_copy_only=False)
        lowercased = pc.utf8_lower(words.filter(is_plain))
        pretokens = TokenizedTexts.between_spaces(
            pc.replace_substring_regex(lowercased, f"{_PUNCTUATION}+", r" \0")
        )
        ids = [
            fallback_encoder(words.filter(~is_plain)),
            pretokens.expand(cached_encoder(pretokens.distinct)),
        ]
        indices = (
            np.where(is_plain, len(ids[0]) + np.cumsum(is_plain), np.cumsum(~is_plain))
            - 1
        )
        return pa.concat_arrays(ids).take(indices)

    return encode


def _build_piece_batch(
    doc_ids: pa.Array, tokens: pa.ListArray, capacity: int, eos_id: int
) -> pa.RecordBatch:
    end_offsets = tokens.offsets.to_numpy()[1:]
    flat_tokens = np.insert(tokens.values.to_numpy(), end_offsets, eos_id).astype(
        TOKEN_TYPE, copy=False
    )
    doc_lengths = np.diff(end_offsets, prepend=0) + 1
    piece_counts = -(-doc_lengths // capacity)
    doc_indices = np.repeat(np.arange(len(doc_lengths)), piece_counts)
    piece_indices = (
        np.arange(len(doc_indices)) - lengths_to_offsets(piece_counts)[doc_indices]
    )
    piece_lengths = np.minimum(
        doc_lengths[doc_indices] - piece_indices * capacity, capacity
    )
    return pa.record_batch(
        {
            ID: doc_ids.take(doc_indices),
            "piece": piece_indices.astype(np.int32),
            "start": piece_indices * capacity,
            "length": piece_lengths,
            "token_ids": binary_array(flat_tokens, lengths_to_offsets(piece_lengths)),
        }
    )
