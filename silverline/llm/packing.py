"""Packing of tokenized documents into sequences of a fixed length.

Only documents longer than a sequence are cut.  The pieces of a task are packed
together, longest first, each into the open sequence that it fills best.  A
segment tree over the free places finds that sequence in logarithmic time.
Nothing is shuffled, and a task holds a bounded number of tokens.
"""

from __future__ import annotations

import os
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame

from silverline.llm.frames import map_arrow
from silverline.llm.words import slices

#: Tokens that are packed together; each such group leaves about one sequence partly filled.
GROUP_TOKENS = 4 << 20
#: Text bytes that are tokenized at once.
TOKENIZED_BYTES = 4 << 20
#: Bytes of words and their ids that a Python worker remembers, and words that it encodes at once.
REMEMBERED_BYTES, ENCODED = 32 << 20, 5000
END_ID = 0


class OpenSequences:
    """Sequences with free places, found by best fit."""

    def __init__(self, length: int):
        self.leaves = 1 << length.bit_length()
        self.filled = np.zeros(2 * self.leaves, np.int64).tolist()  # open sequences below each node
        self.free = defaultdict(list)

    def put(self, free: int, sequence: int) -> None:
        self.free[free].append(sequence)
        self._count(free, 1)

    def take(self, least: int) -> tuple[int, int] | None:
        """Remove the sequence with the fewest free places, at least ``least``: (free places, sequence)."""
        node = least + self.leaves
        if not self.filled[node]:
            while node > 1 and (node & 1 or not self.filled[node + 1]):  # up until a right neighbour has one
                node >>= 1
            if node <= 1:
                return None
            node += 1
            while node < self.leaves:
                node = 2 * node if self.filled[2 * node] else 2 * node + 1
        free = node - self.leaves
        self._count(free, -1)
        return free, self.free[free].pop()

    def _count(self, free: int, change: int) -> None:
        node = free + self.leaves
        while node:
            self.filled[node] += change
            node >>= 1


def best_fit(lengths: np.ndarray, limit: int) -> tuple[np.ndarray, np.ndarray]:
    """The sequence, from 0, and the offset in it of each piece."""
    sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    bins, n = OpenSequences(limit), 0
    for i in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[i])
        found = bins.take(length) if length < limit else None
        if found is None:
            found, n = (limit, n), n + 1
        free, sequence[i] = found
        offset[i] = limit - free
        if free > length:
            bins.put(free - length, int(sequence[i]))
    return sequence, offset


class WordTokenizer:
    """Ids of whole texts from a tokenizer that never joins tokens over white space.

    Each distinct word is encoded once.  Punctuation after an ASCII letter
    always starts a new token, so it is set apart to leave fewer distinct words.
    Words met before are remembered in three flat arrays of bounded size.
    """

    def __init__(self, definition: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self._forget()

    def _forget(self) -> None:
        self.words = pa.array([], pa.large_string())
        self.ids, self.ends = np.zeros(0, np.uint32), np.zeros(1, np.int64)

    def _learn(self, words: pa.Array) -> None:
        """Remember the ids of new words."""
        ids, sizes = [self.ids], []
        for at in range(0, len(words), ENCODED):  # the tokenizer returns far more than ids for each word
            found = [x.ids for x in self.tokenizer.encode_batch_fast(words.slice(at, ENCODED).to_pylist(), add_special_tokens=False)]
            sizes += map(len, found)
            ids.append(np.fromiter(chain.from_iterable(found), np.uint32))
        self.words = pa.concat_arrays([self.words, words])
        self.ids = np.concatenate(ids)
        self.ends = np.concatenate([self.ends, self.ends[-1] + np.cumsum(np.array(sizes, np.int64))])

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids, each text ending with ``END_ID``, and where each text starts."""
        texts = pc.fill_null(texts, "").cast(pa.large_string())
        # Special tokens like <|endoftext|> are known by their exact spelling.
        lowered = pc.if_else(pc.match_substring(texts, "<|"), texts, pc.ascii_lower(texts))
        parts = pc.ascii_split_whitespace(pc.replace_substring_regex(lowered, r"([a-z])([.,;:!?])", r"\1 \2"))
        coded = parts.flatten().dictionary_encode()
        if self.words.nbytes + self.ids.nbytes > REMEMBERED_BYTES:
            self._forget()
        known = pc.index_in(coded.dictionary, self.words)
        self._learn(coded.dictionary.filter(known.is_null()))
        known = np.array(pc.fill_null(known, -1), dtype=np.int64)
        known[known < 0] = np.arange(len(self.words) - np.count_nonzero(known < 0), len(self.words))
        starts = np.asarray(parts.offsets, dtype=np.int64)
        starts, words = starts - starts[0], known[np.asarray(coded.indices)]
        size = np.diff(self.ends)[words]
        ends = np.concatenate([[0], np.cumsum(size)])
        text_starts = ends[starts] + np.arange(len(starts))  # the end ids of the texts before
        out = np.full(text_starts[-1], END_ID, np.uint32)
        is_word = np.ones(len(out), bool)
        is_word[text_starts[1:] - 1] = False
        place = np.repeat((self.ends[words] - ends[:-1]), size)
        place += np.arange(len(place))
        out[is_word] = self.ids[place]
        return out, text_starts


@lru_cache(maxsize=1)
def tokenizer_of(definition: str) -> WordTokenizer:
    """The tokenizer of this Python worker, kept from task to task."""
    return WordTokenizer(definition)


def pack(
    docs: DataFrame, tokenizer: str | None = None, length: int = 2048, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Pack the texts of ``docs`` into sequences of at most ``length`` tokens.

    ``tokenizer`` is the file of a word-level BPE tokenizer; the default is
    word_bpe_49k.json in the folder that TOKENIZER_DIR names.  Returns one row
    per piece: id, piece (from 0), start (ids of its document before it),
    length, ids (unsigned 32-bit little-endian integers), sequence_id and
    offset.  Null and blank texts make a piece that holds the end id alone.
    """
    with open(tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        definition = f.read()
    narrow = docs.select(id_col, text_col)

    def groups(batches) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
        """Document ids, token ids and document starts of up to GROUP_TOKENS tokens, or one longer text."""
        encode = tokenizer_of(definition)
        held, tokens = [], 0
        for rows in slices(batches, text_col, TOKENIZED_BYTES):
            ids, starts = encode(rows.column(text_col))
            if held and tokens + len(ids) > GROUP_TOKENS:
                yield _joined(held)
                held, tokens = [], 0
            held.append((rows.column(id_col), ids, starts))
            tokens += len(ids)
        if held:
            yield _joined(held)

    def run(batches):
        sequences = TaskContext.get().partitionId() << 40
        for names, ids, starts in groups(batches):
            pieces = -(-np.diff(starts) // length)
            doc = np.repeat(np.arange(len(names)), pieces)
            piece = np.arange(len(doc)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
            begin = starts[doc] + piece * length
            size = np.minimum(starts[doc + 1] - begin, length)
            sequence, offset = best_fit(size, length)
            data = pa.LargeBinaryArray.from_buffers(
                pa.large_binary(), len(doc), [None, pa.py_buffer(4 * np.append(begin, len(ids))), pa.py_buffer(ids.astype("<u4", copy=False))]
            )
            out = pa.RecordBatch.from_arrays(
                [names.take(pa.array(doc)), pa.array(piece, pa.int32()), pa.array(piece * length), pa.array(size), data.cast(pa.binary()),
                 pa.array(sequences + sequence), pa.array(offset)],
                [id_col, "piece", "start", "length", "ids", "sequence_id", "offset"],
            )
            sequences += int(sequence.max()) + 1
            for at in range(0, len(doc), 500):
                yield out.slice(at, 500)
            del ids, data, out
            pa.default_memory_pool().release_unused()

    kind = narrow.schema[0].dataType.simpleString()
    return map_arrow(narrow, run, f"`{id_col}` {kind}, piece int, start bigint, length bigint, ids binary, sequence_id bigint, offset bigint")


def _joined(held: list) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    sizes = np.cumsum([0, *(len(ids) for _, ids, _ in held)])
    starts = [starts[:-1] + before for before, (_, _, starts) in zip(sizes, held, strict=False)]
    return pa.concat_arrays([names for names, _, _ in held]), np.concatenate([ids for _, ids, _ in held]), np.append(np.concatenate(starts), sizes[-1])
