"""Rank documents against many query items with BM25, without building a document index.

All item terms are compiled into a broadcast Aho-Corasick automaton. Terms and document words are
padded with spaces so that only whole words match. A single pass over the documents computes their
lengths and term frequencies. These counts are materialized until the corpus statistics are known,
then scored using the automaton's term-to-item posting lists. Only each task's top documents per
item are shuffled, not the texts or term frequencies.

Items are processed in bounded-size blocks, each with its own automaton and pass over the corpus.
"""

import hashlib
import math
import re
from collections.abc import Collection, Iterator, Sequence
from itertools import pairwise
from operator import itemgetter
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    arrow_udf,
    call_function,
    col,
    concat,
    count_if,
    desc,
    explode,
    expr,
    lit,
    octet_length,
    sha2,
    size,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import StructType

from growthmill.llm.frames import (
    limit_arrow_batches,
    ensure_parallelism,
    broadcast_to_workers,
)
from growthmill.llm.text import utf8, words
from growthmill.operators.frames import union_all
from growthmill.operators.ordering import exclusive_cumulative_sum, top_n_per_group
from growthmill.runtime import create_literal_df, materialize, register_module_by_value

# Bytes of item terms per block. An automaton has at most one node per byte.
BLOCK_BYTES = 4 << 20

# Longer words are replaced by their digest in both items and documents to keep the trie shallow.
_LONGEST_TERM = 64
_LONG_WORD = re.compile(rb"(?<= )[^ ]{%d,}" % (_LONGEST_TERM + 1))
# Budget for the score cells and term-item pairs that a task holds in memory at once.
_CELLS = 1 << 20

_WORD_BYTES = [byte >= 0x80 or chr(byte).isalnum() for byte in range(256)]
_SPACED = bytes(byte if _WORD_BYTES[byte] else ord(" ") for byte in range(256)).lower()
_SHAPE = bytes(ord("w" if is_word else " ") for is_word in _WORD_BYTES)

register_module_by_value(__name__)


class Bm25(NamedTuple):
    """Fixed-point BM25, so that scores do not depend on summation order."""

    k1_tenths: int = 8
    b_percent: int = 90

    def weights(self, doc_frequencies: Sequence[int], n_documents: int) -> np.ndarray:
        """Return each term's inverse document frequency, scaled by 1000."""
        ratios = (
            (2 * n_documents + 2) / (2 * frequency + 1) for frequency in doc_frequencies
        )
        return np.array(
            [math.floor(1000 * math.log(ratio)) for ratio in ratios], np.int64
        )

    def damping(self, doc_length: Column, n_documents: int, n_tokens: int) -> Column:
        """Return the term frequency, scaled by 1000, that gives a document half a term's weight."""
        scaled_length = doc_length.cast("decimal(10,0)") * (
            self.b_percent * n_documents
        )
        relative_length = call_function("div", scaled_length, lit(max(n_tokens, 1)))
        return self.k1_tenths * (100 - self.b_percent + relative_length)


def _distinct_terms(text: str) -> Column:
    def hash_if_long(word: Column) -> Column:
        digest = concat(lit("#"), sha2(word, 256))
        return when(octet_length(word) > _LONGEST_TERM, digest).otherwise(word)

    return transform(array_distinct(words(text)), hash_if_long)


def _digest(word: re.Match) -> bytes:
    return b"#" + hashlib.sha256(word[0]).hexdigest().encode()


def _to_list_array(arrays: Sequence[np.ndarray]) -> pa.ListArray:
    offsets = np.cumsum([0, *map(len, arrays)])
    return pa.ListArray.from_arrays(offsets, np.concatenate(arrays).astype(np.int32))


class TermAutomaton:
    """Matches item terms in texts, emitting term ids that index term-to-item posting lists.

    Built from rows of ``item_id`` and ``term``. ``partial_ids`` are the items that also have terms
    in other blocks.
    """

    def __init__(self, item_terms: pa.Table, partial_ids: Collection = ()):
        terms = pc.dictionary_encode(item_terms["term"].combine_chunks())
        items = pc.dictionary_encode(
            item_terms["item_id"].combine_chunks(), null_encoding="encode"
        )
        self.item_ids = items.dictionary
        self.n_terms = len(terms.dictionary)
        self.is_partial = np.array(
            [item in partial_ids for item in self.item_ids.to_pylist()]
        )
        self._automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for term_id, term in enumerate(terms.dictionary.to_pylist()):
            self._automaton.add_word(f" {term} ".encode().decode("latin-1"), term_id)
        self._automaton.make_automaton()
        self._holders = items.indices.to_numpy()[terms.indices.to_numpy().argsort()]
        self._n_holders = np.bincount(terms.indices.to_numpy())
        self._holders_end = self._n_holders.cumsum()

    def count(self, text: bytes) -> tuple[int, np.ndarray, np.ndarray]:
        """Return the text's word count, the matched term ids and their frequencies."""
        normalized = b" %b " % text.translate(_SPACED)
        word_mask = normalized.translate(_SHAPE)
        if b"w" * (_LONGEST_TERM + 1) in word_mask:
            normalized = _LONG_WORD.sub(_digest, normalized)
        term_ids = map(
            itemgetter(1), self._automaton.iter(normalized.decode("latin-1"))
        )
        return word_mask.count(b" w"), *np.unique(
            np.fromiter(term_ids, np.int32), return_counts=True
        )

    def scores(
        self, terms: pa.ListArray, term_scores: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Sum each document's term scores for every item that contains those terms.

        Yields the first document's index and a document-by-item score matrix for each bounded chunk.
        """
        term_ids = terms.flatten().to_numpy()
        offsets = terms.offsets.to_numpy()
        offsets = offsets - offsets[0]
        fan_out = self._n_holders[term_ids]
        n_items = len(self.item_ids)
        cumulative_cells = np.append(0, fan_out.cumsum())[
            offsets[:-1]
        ] + n_items * np.arange(len(terms))
        chunk_starts = np.flatnonzero(np.diff(cumulative_cells // _CELLS, prepend=-1))
        for start, stop in pairwise([*chunk_starts, len(terms)]):
            chunk = slice(offsets[start], offsets[stop])
            repeats = fan_out[chunk]
            posting_shifts = (
                self._holders_end[term_ids[chunk]] - repeats.cumsum()
            ).repeat(repeats)
            item_indices = self._holders[
                posting_shifts + np.arange(len(posting_shifts))
            ]
            doc_indices = np.arange(stop - start).repeat(
                np.diff(offsets[start : stop + 1])
            )
            scores = np.zeros((stop - start) * n_items, np.int64)
            np.add.at(
                scores,
                (doc_indices * n_items).repeat(repeats) + item_indices,
                term_scores[chunk].repeat(repeats),
            )
            yield start, scores.reshape(-1, n_items)


class _TopKDocuments:
    """Running top ``k`` documents per item, as rows of item index, doc id, text hash and score."""

    def __init__(self, n_items: int, k: int):
        self.rows, self._k = np.empty((0, 4), np.int64), k
        self.bars = np.ones(n_items, np.int64)

    def offer(self, candidates: np.ndarray) -> None:
        """Merge candidates into the top ``k`` and update ``bars``, the per-item score thresholds."""
        rows = np.concatenate([self.rows, candidates])
        rows = rows[np.lexsort((-rows[:, 3], rows[:, 1], rows[:, 0]))]
        rows = rows[np.append(True, (rows[1:, :2] != rows[:-1, :2]).any(axis=1))]
        rows = rows[np.lexsort((rows[:, 1], -rows[:, 3], rows[:, 0]))]
        ranks = np.arange(len(rows)) - rows[:, 0].searchsorted(rows[:, 0])
        self.rows, kth_rows = rows[ranks < self._k], rows[ranks == self._k - 1]
        self.bars[kth_rows[:, 0]] = kth_rows[:, 3]


def _partition_top_k(
    batches: Iterator[pa.RecordBatch],
    automaton: TermAutomaton,
    idf_weights: np.ndarray,
    k: int,
) -> Iterator[np.ndarray]:
    """Yield each item's top ``k`` documents, plus all partial scores, which cannot be ranked yet."""
    top_k = _TopKDocuments(len(automaton.item_ids), k)
    for batch in batches:
        terms = batch["terms"]
        counts = batch["counts"].flatten().to_numpy().astype(np.int64)
        damping = batch["damping"].to_numpy().repeat(terms.value_lengths().to_numpy())
        saturation = 1_000_000_000 * counts // (1000 * counts + damping)
        term_scores = idf_weights[terms.flatten().to_numpy()] * saturation
        doc_keys = np.column_stack(
            [batch["doc_id"].to_numpy(), batch["text_hash"].to_numpy()]
        )
        for start, scores in automaton.scores(terms, term_scores):
            doc_indices, item_indices = np.nonzero(scores >= top_k.bars)
            candidates = np.column_stack(
                [
                    item_indices,
                    doc_keys[start + doc_indices],
                    scores[doc_indices, item_indices],
                ]
            )
            is_partial = automaton.is_partial[item_indices]
            if is_partial.any():
                yield candidates[is_partial]
            if not is_partial.all():
                top_k.offer(candidates[~is_partial])
    yield top_k.rows


def _search_block(
    documents: DataFrame,
    automaton: TermAutomaton,
    k: int,
    bm25: Bm25,
    schema: StructType,
) -> DataFrame:
    broadcast_automaton = broadcast_to_workers(documents.sparkSession, automaton)

    @arrow_udf("struct<length: bigint, terms: array<int>, counts: array<int>>")
    def count_terms(texts: pa.Array) -> pa.Array:
        lengths, terms, counts = zip(
            *map(broadcast_automaton.value.count, texts.to_pylist())
        )
        columns = (
            pa.array(lengths, pa.int64()),
            _to_list_array(terms),
            _to_list_array(counts),
        )
        return pa.StructArray.from_arrays(columns, ["length", "terms", "counts"])

    scanned = documents.withColumns(
        {"text_hash": xxhash64("text"), "found": count_terms("text")}
    )
    term_counts = materialize(scanned.select("doc_id", "text_hash", "found.*"))
    doc_length = col("length")
    n_documents, n_tokens = term_counts.agg(
        count_if(doc_length > 0), zeroifnull(F.sum(doc_length))
    ).first()
    doc_frequencies = dict(
        term_counts.select(explode("terms")).groupBy("col").count().collect()
    )
    idf_weights = bm25.weights(
        [doc_frequencies.get(term_id, 0) for term_id in range(automaton.n_terms)],
        n_documents,
    )

    def rank_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _partition_top_k(
            batches, broadcast_automaton.value, idf_weights, k
        ):
            item_indices, *other_columns = np.ascontiguousarray(rows.T)
            yield pa.record_batch(
                [broadcast_automaton.value.item_ids.take(item_indices), *other_columns],
                schema.names,
            )

    matched_docs = term_counts.filter(col("doc_id").isNotNull() & (size("terms") > 0))
    damping = bm25.damping(doc_length, n_documents, n_tokens)
    return matched_docs.withColumn("damping", damping).mapInArrow(
        rank_partition, schema
    )


def _build_automata(items: DataFrame, block_bytes: int) -> Iterator[TermAutomaton]:
    """Split item terms into blocks ordered by item id, and yield one automaton per block.

    Only the first and last item in a block can be partial.
    """
    item_terms = items.select(
        "item_id", explode(_distinct_terms("text")).alias("term")
    ).distinct()
    with_offsets = exclusive_cumulative_sum(
        item_terms, item_terms.columns, octet_length("term") + len("  "), "before"
    )
    blocks = materialize(
        with_offsets.withColumn("block", expr(f"before div {block_bytes}"))
    )
    item_key = struct("item_id")
    block_bounds = sorted(
        blocks.groupBy("block")
        .agg(F.min(item_key).item_id, F.max(item_key).item_id)
        .collect()
    )
    partial_ids = {
        last for (_, _, last), (_, first, _) in pairwise(block_bounds) if last == first
    }
    for block_id, _, _ in block_bounds:
        yield TermAutomaton(
            blocks.filter(col("block") == block_id).toArrow(), partial_ids
        )


def search(
    documents: DataFrame,
    items: DataFrame,
    k: int = 10,
    bm25: Bm25 = Bm25(),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return each item's top ``k`` documents scoring above 0 as ``item_id, rank, doc_id, score``.

    The full ``text`` is tokenized into runs of ASCII letters, digits and non-ASCII characters, with
    ASCII letters lowercased. Terms are deduplicated per item. Corpus statistics cover all documents
    with at least one term. Ties are broken by ``doc_id``, and results do not depend on
    ``block_bytes``.

    Null and empty texts have no terms and never match. Rows with the same ``item_id``, including
    null, form one item. Rows of ``documents`` count towards the statistics regardless of id, but
    null ids are never returned, and duplicate ids keep only their highest score. Other columns are
    ignored, and the result is empty if either input is empty.
    """
    if k < 1 or block_bytes < 1 or bm25.k1_tenths < 0 or not 0 <= bm25.b_percent <= 100:
        raise ValueError(
            "k and block_bytes must be positive, k1 not negative, and b a percentage"
        )
    spark = documents.sparkSession
    limit_arrow_batches(spark)
    doc_id = col("doc_id").cast("bigint").alias("doc_id")
    texts = ensure_parallelism(documents.select(doc_id, utf8("text").alias("text")))
    score_schema = StructType.fromDDL("doc_id bigint, text_hash bigint, score bigint")
    schema = StructType([items.schema["item_id"], *score_schema]).toNullable()

    block_results = [create_literal_df(spark, [], schema)]
    has_partial_items = False
    for block_id, automaton in enumerate(_build_automata(items, block_bytes)):
        candidates = _search_block(texts, automaton, k, bm25, schema)
        block_results.append(candidates.withColumn("block", lit(block_id)))
        has_partial_items |= automaton.is_partial.any()
    candidates = union_all(block_results)
    if has_partial_items:
        grouped_by_text = candidates.distinct().groupBy(
            "item_id", "doc_id", "text_hash"
        )
        candidates = grouped_by_text.agg(F.sum("score").alias("score"))
    scores = candidates.groupBy("item_id", "doc_id").agg(F.max("score").alias("score"))
    top_k = top_n_per_group(scores, ["item_id"], [desc("score"), "doc_id"], k)
    return top_k.select("item_id", col("position").alias("rank"), "doc_id", "score")
