"""Linear-time byte-level byte-pair encoding (BPE) and decoding.

Two tokens are *compatible* if applying BPE to their concatenated bytes yields the same two tokens.
A token sequence is the BPE encoding of its bytes if and only if all adjacent pairs are compatible
(Berglund and van der Merwe, "Formalizing BPE tokenization", 2023). The encoder therefore never runs
merges on the text. It greedily takes the longest token at each position, and backtracks to shorter
ones when a pair is incompatible. Each prefix has only one valid sequence, so no position is visited
twice.

One pass of an Aho-Corasick automaton finds the candidate tokens at all positions. The library
matches strings, so bytes are decoded as Latin-1. The pre-tokenized pieces of each batch are
deduplicated before encoding, and the search over short pieces is vectorized with NumPy.
"""

import base64
import math
import os
import sys
from collections.abc import Callable, Iterable, Iterator, Mapping
from functools import cache, lru_cache
from itertools import chain, pairwise

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf

from growthmill.functions.documents import evaluate_once
from growthmill.llm.frames import (
    limit_arrow_batches,
    ensure_parallelism,
    broadcast_to_workers,
)
from growthmill.llm.text import utf8
from growthmill.runtime import register_module_by_value
from growthmill.sources import files

# Pre-tokenization pattern for the 50k vocabularies. Contractions, words, numbers, other characters
# and whitespace are encoded as separate pieces.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
RANKS_FILE = "byte_bpe_50k.tiktoken"

# Size of the token pair compatibility cache. A prime distributes the keys evenly across slots.
_MEMO_ENTRIES = 2_097_143
_RECENT_PAIRS = 1 << 16
_PIECES_PER_SEARCH = 1 << 15
# Longer pieces are searched individually, as they would stall the rest of the vectorized batch.
_SHORT_PIECE_BYTES = 48
_NO_TOKEN = -1

register_module_by_value(__name__)


class _PredicateCache:
    """A fixed-size, direct-mapped cache for an integer predicate. Collisions evict old entries."""

    def __init__(self, predicate: Callable[[int], bool]):
        self._test = predicate
        # Each entry packs the key into the high bits and the result into the lowest bit.
        self._entries = np.full(_MEMO_ENTRIES, -1)

    def __call__(self, keys: np.ndarray) -> np.ndarray:
        entries = self._entries[keys % len(self._entries)]
        misses = np.flatnonzero(entries >> 1 != keys)
        if len(misses):
            new_keys, inverse = np.unique(keys[misses], return_inverse=True)
            new_entries = new_keys << 1 | np.fromiter(
                map(self._test, new_keys.tolist()), bool
            )
            self._entries[new_keys % len(self._entries)] = new_entries
            entries[misses] = new_entries[inverse]
        return entries & 1 == 1


class _PreTokenizer:
    """Splits text by a regex, using Arrow's Unicode tables to classify letters and numbers.

    The regex module adopts new Unicode versions far sooner than Arrow and common tokenizers do. By
    default it would split recently added characters differently and produce different token ids.
    """

    def __init__(self, pattern: str):
        self._pattern = regex.compile(pattern)
        code_points = np.arange(sys.maxunicode + 1, dtype="<u4")
        all_chars = code_points.tobytes().decode("utf-32-le", "ignore")
        alnum = pa.array(regex.findall(r"[\p{L}\p{N}]", all_chars))
        self._too_new = frozenset(
            alnum.filter(pc.invert(pc.utf8_is_alnum(alnum))).to_pylist()
        )
        self._as_symbols = dict.fromkeys(
            map(ord, self._too_new), "\N{REPLACEMENT CHARACTER}"
        )

    def __call__(self, text: str) -> list[str]:
        if text.isascii() or self._too_new.isdisjoint(text):
            return self._pattern.findall(text, concurrent=False)
        matches = self._pattern.finditer(text.translate(self._as_symbols))
        return [text[match.start() : match.end()] for match in matches]


class ByteCodec:
    """A byte-level BPE codec defined by ``ranks``, which maps each token's bytes to its id.

    Lower ids merge first. Every single byte must be a token. There are no special tokens.
    """

    def __init__(self, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError("every single byte must have a rank")
        self._definition = ranks, pattern
        self._split = _PreTokenizer(pattern)
        self._ids = {
            token.decode("latin-1"): rank for token, rank in ranks.items() if token
        }
        id_to_token = {rank: token for token, rank in ranks.items()}
        tokens = [id_to_token.get(rank) for rank in range(max(id_to_token) + 1)]
        self._bytes = pa.array(tokens, pa.large_binary())
        self._tokens = [(token or b"").decode("latin-1") for token in tokens]
        self._lengths = np.array([len(token) for token in self._tokens])
        self._shorter = np.array(
            [self._longest_proper_prefix(token) for token in self._tokens]
        )
        # One- and two-byte tokens match almost everywhere, so use lookup tables, not the automaton.
        self._one_byte = np.array([ranks[bytes([byte])] for byte in range(256)])
        self._two_bytes = self._one_byte.repeat(256).reshape(256, 256)
        self._automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for token, rank in self._ids.items():
            if len(token) == 2:
                self._two_bytes[ord(token[0]), ord(token[1])] = rank
            elif len(token) > 2:
                self._automaton.add_word(token, rank)
        self._automaton.make_automaton()
        self._history = cache(self._merge_history)
        self._is_compatible = lru_cache(_RECENT_PAIRS)(self._stay_apart)
        self._are_compatible = _PredicateCache(self._stay_apart)

    def __reduce__(self):
        return type(self), self._definition

    @property
    def n_ids(self) -> int:
        """The highest token id plus one. Special token ids can start here."""
        return len(self._bytes)

    def encode(self, text: str) -> np.ndarray:
        """Encode one text to token ids. For many texts, ``encode_batch`` is much faster."""
        return self.encode_batch([text]).flatten().to_numpy()

    def encode_batch(self, texts: Iterable[str]) -> pa.ListArray:
        """Encode each text to token ids. Each match of the split pattern is encoded separately."""
        split_texts = [pa.array(self._split(text), pa.string()) for text in texts]
        pieces = (
            pa.chunked_array(split_texts, pa.string())
            .combine_chunks()
            .dictionary_encode()
        )
        encoded = [
            self._encode_pieces(pieces.dictionary[start : start + _PIECES_PER_SEARCH])
            for start in range(0, len(pieces.dictionary), _PIECES_PER_SEARCH)
        ]
        ids = (
            pa.chunked_array(encoded, pa.list_(pa.int32()))
            .combine_chunks()
            .take(pieces.indices)
        )
        piece_offsets = np.cumsum([0, *map(len, split_texts)])
        return pa.ListArray.from_arrays(ids.offsets.take(piece_offsets), ids.values)

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Decode each id list to bytes, or to null if it is null or has a null or unknown id."""
        ids = id_lists.values
        in_range = pc.and_(pc.greater_equal(ids, 0), pc.less(ids, len(self._bytes)))
        tokens = self._bytes.take(pc.if_else(in_range, ids, None))
        token_lists = pa.LargeListArray.from_arrays(id_lists.offsets.to_numpy(), tokens)
        joined = pc.binary_join(token_lists, pa.scalar(b"", pa.large_binary()))
        return pc.if_else(id_lists.is_valid(), joined, None).cast(pa.binary())

    def _longest_proper_prefix(self, token: str) -> int:
        prefixes = (token[:length] for length in range(len(token) - 1, 0, -1))
        return next(
            (self._ids[prefix] for prefix in prefixes if prefix in self._ids), _NO_TOKEN
        )

    def _merge_history(self, token: int) -> tuple[tuple[float, str, str], ...] | None:
        """Return the merge steps that build a token from its bytes, or None if it is unreachable.

        Each step holds the rank of the next merge, and the first and last part before that merge.
        """
        parts, steps = list(self._tokens[token]), []
        while True:
            ranks = [
                self._ids.get(first + second, math.inf)
                for first, second in pairwise(parts)
            ]
            min_rank = min(ranks, default=math.inf)
            steps.append((min_rank, parts[0], parts[-1]))
            if min_rank == math.inf:
                return tuple(steps) if len(parts) == 1 else None
            index = ranks.index(min_rank)
            parts[index : index + 2] = [self._tokens[min_rank]]

    def _stay_apart(self, pair: int) -> bool:
        """Return whether two tokens, packed into one integer, are compatible.

        Replays both merge histories. They are incompatible if a cross-boundary merge comes first.
        """
        left, right = map(self._history, divmod(pair, len(self._tokens)))
        if left is None or right is None:
            return False
        left_step = right_step = 0
        while True:
            left_rank, _, left_suffix = left[left_step]
            right_rank, right_prefix, _ = right[right_step]
            if (
                left_rank
                > self._ids.get(left_suffix + right_prefix, math.inf)
                <= right_rank
            ):
                return False
            if right_rank < left_rank:
                right_step += 1
            elif left_rank < math.inf:
                left_step += 1
            else:
                return True

    def _encode_pieces(self, pieces: pa.StringArray) -> pa.ListArray:
        """Encode each piece to token ids. Positions are byte offsets in the concatenated pieces."""
        joined = pc.binary_join(pa.ListArray.from_arrays([0, len(pieces)], pieces), "")[
            0
        ]
        sizes = pc.binary_length(pieces).to_numpy()
        offsets = np.append(0, sizes.cumsum())
        starts, ends = offsets[:-1], offsets[1:]
        remaining_bytes = ends.repeat(sizes) - np.arange(ends[-1])
        longest = self._longest_tokens(joined.as_buffer().to_pybytes(), remaining_bytes)

        # Each selected token is stored at the position of its last byte.
        selected = np.full(len(remaining_bytes), _NO_TOKEN)
        is_short = (sizes > 0) & (sizes <= _SHORT_PIECE_BYTES)
        self._search_together(longest, selected, starts[is_short], ends[is_short])
        for start, end in zip(starts[~is_short], ends[~is_short]):
            self._search_alone(longest[start : end + 1], selected[start:end])
        token_positions = np.flatnonzero(selected != _NO_TOKEN)
        ids = pa.array(selected[token_positions], pa.int32())
        return pa.ListArray.from_arrays(token_positions.searchsorted(offsets), ids)

    def _longest_tokens(self, data: bytes, max_bytes: np.ndarray) -> np.ndarray:
        """Return the longest token within ``max_bytes`` at each position, plus an end sentinel."""
        byte_values = np.frombuffer(data, np.uint8)
        pair_tokens = self._two_bytes[byte_values, np.roll(byte_values, -1)]
        longest = np.where(max_bytes > 1, pair_tokens, self._one_byte[byte_values])
        matches = (
            self._automaton.iter(data.decode("latin-1")) if len(self._automaton) else ()
        )
        match_ends, tokens = (
            np.fromiter(chain.from_iterable(matches), np.int64).reshape(-1, 2).T
        )
        lengths = self._lengths[tokens]
        starts = match_ends - lengths + 1
        best_lengths = np.zeros_like(longest)
        np.maximum.at(
            best_lengths, starts, np.where(lengths <= max_bytes[starts], lengths, 0)
        )
        is_longest = lengths == best_lengths[starts]
        longest[starts[is_longest]] = tokens[is_longest]
        return np.append(longest, _NO_TOKEN)

    def _search_alone(self, longest: np.ndarray, selected: np.ndarray) -> None:
        """Fill ``selected`` for one piece by longest match, backtracking on incompatible pairs."""
        longest, lengths, prefix_ids = map(
            memoryview, (longest, self._lengths, self._shorter)
        )
        path, position, token = [], 0, longest[0]
        while position < len(selected):
            if token == _NO_TOKEN:
                position -= lengths[path[-1]]
                token = prefix_ids[path.pop()]
            elif not path or self._is_compatible(path[-1] * len(lengths) + token):
                path.append(token)
                position += lengths[token]
                token = longest[position]
            else:
                token = prefix_ids[token]
        selected[self._lengths[path].cumsum() - 1] = path

    def _search_together(
        self,
        longest: np.ndarray,
        selected: np.ndarray,
        starts: np.ndarray,
        ends: np.ndarray,
    ) -> None:
        """Run a vectorized ``_search_alone``, stepping each unfinished piece once per iteration."""
        position, token = starts, longest[starts]
        while len(position):
            previous = selected[position - 1]
            must_backtrack = token == _NO_TOKEN
            is_valid = ~must_backtrack
            idx = np.flatnonzero(is_valid & (position > starts))
            is_valid[idx] = self._are_compatible(
                previous[idx] * len(self._lengths) + token[idx]
            )
            selected[position[must_backtrack] - 1] = _NO_TOKEN
            token = np.where(must_backtrack, previous, token)
            position = position + self._lengths[token] * (
                is_valid.astype(int) - must_backtrack
            )
            selected[position[is_valid] - 1] = token[is_valid]
            token = np.where(is_valid, longest[position], self._shorter[token])
            keep = np.flatnonzero(position < ends)
            position = position[keep]
            token = token[keep]
            starts = starts[keep]
            ends = ends[keep]


def load_codec(
    spark: SparkSession, path: str | None = None, pattern: str = SPLIT_PATTERN
) -> ByteCodec:
    """Load a codec from a rank file on any filesystem. Each line holds a base64 token and its id.

    ``path`` defaults to ``RANKS_FILE`` in the local directory given by ``TOKENIZER_DIR``.
    """
    if path is None:
        if "TOKENIZER_DIR" not in os.environ:
            raise ValueError("name a rank file, or set TOKENIZER_DIR")
        path = f"file://{os.path.abspath(os.environ['TOKENIZER_DIR'])}/{RANKS_FILE}"
    entries = (
        line.rpartition(" ")
        for line in files.read_text(spark, path).splitlines()
        if line
    )
    return ByteCodec(
        {base64.b64decode(token): int(rank) for token, _, rank in entries}, pattern
    )


def _as_strings(texts: pa.Array) -> Iterator[str]:
    return (text.as_py().decode(errors="replace") for text in texts)


def encode_texts(documents: DataFrame, codec: ByteCodec) -> DataFrame:
    """Add ``token_ids``, the encoding of the full ``text``. Null or empty text yields no ids.

    Invalid UTF-8 bytes are encoded as the replacement character.
    """
    limit_arrow_batches(documents.sparkSession)
    broadcast_codec = broadcast_to_workers(documents.sparkSession, codec)

    @arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        return broadcast_codec.value.encode_batch(_as_strings(texts))

    # Prevent Spark from re-running the encoder for every downstream Python UDF that reads the ids.
    return ensure_parallelism(documents).withColumn(
        "token_ids", evaluate_once(encode(utf8("text")))
    )


def decode_tokens(encoded_df: DataFrame, codec: ByteCodec) -> DataFrame:
    """Add ``decoded``, the bytes of ``token_ids``, which may end in the middle of a character.

    An empty list yields empty bytes. A null list, or one with a null or unknown id, yields null.
    """
    limit_arrow_batches(encoded_df.sparkSession)
    broadcast_codec = broadcast_to_workers(encoded_df.sparkSession, codec)

    @arrow_udf("binary")
    def decode(id_lists: pa.Array) -> pa.Array:
        return broadcast_codec.value.decode(id_lists)

    return encoded_df.withColumn("decoded", decode("token_ids"))


def round_trip(documents: DataFrame, codec: ByteCodec) -> DataFrame:
    """Fuse ``encode_texts`` and ``decode_tokens`` to use one Python worker per task, not two."""
    limit_arrow_batches(documents.sparkSession)
    broadcast_codec = broadcast_to_workers(documents.sparkSession, codec)
    output_cols = ["token_ids", "decoded"]

    @arrow_udf("struct<token_ids: array<int>, decoded: binary>")
    def encode_and_decode(texts: pa.Array) -> pa.Array:
        ids = broadcast_codec.value.encode_batch(_as_strings(texts))
        return pa.StructArray.from_arrays(
            [ids, broadcast_codec.value.decode(ids)], output_cols
        )

    result = encode_and_decode(utf8("text"))
    return ensure_parallelism(documents).withColumns(
        {name: result[name] for name in output_cols}
    )
