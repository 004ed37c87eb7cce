"""Words and character n-grams of Arrow text columns, as numpy arrays.

Texts are worked on batch by batch: every distinct word of a batch is looked
at once, and its result is spread to all places where the word stands.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Text bytes that are worked on at once; a single longer text is taken alone.
SLICE_BYTES = 8 << 20
#: Bytes of distinct words whose characters and n-grams are looked at together; these take some 150 times as much memory.
PART_BYTES = 128 << 10

MIX = (np.uint64(0xFF51AFD7ED558CCD), np.uint64(0xC4CEB9FE1A85EC53))
STEP = np.uint64(0x9E3779B97F4A7C15)
HALF = np.uint64(33)


def mixed(x: np.ndarray) -> np.ndarray:
    """64-bit integers with their bits spread evenly (the finalizer of MurmurHash3)."""
    x = x ^ (x >> HALF)
    x = x * MIX[0]
    x ^= x >> HALF
    x = x * MIX[1]
    x ^= x >> HALF
    return x


def slices(batches: Iterable[pa.RecordBatch], text: str = "text", most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The rows of ``batches`` in slices of bounded text size."""
    for batch in batches:
        sizes = np.cumsum(np.asarray(pc.fill_null(pc.binary_length(batch.column(text)), 0), dtype=np.int64))
        start = 0
        while start < batch.num_rows:
            before = sizes[start - 1] if start else 0
            end = max(start + 1, int(np.searchsorted(sizes, before + most, side="right")))
            # Copied, because some Arrow kernels misread arrays that start within another one.
            yield batch.take(pa.array(np.arange(start, end)))
            start = end


def parts(vocabulary: pa.Array) -> Iterator[pa.Array]:
    """The words in parts of bounded size, in order; a single longer word is taken alone."""
    for rows in slices([pa.RecordBatch.from_arrays([vocabulary], ["word"])], "word", PART_BYTES):
        yield rows.column("word")


@dataclass
class Words:
    """Words of some texts: text i has ``codes[starts[i]:starts[i + 1]]``, places in ``vocabulary``."""

    starts: np.ndarray
    codes: np.ndarray
    vocabulary: pa.Array

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.starts)

    @property
    def text_of(self) -> np.ndarray:
        """For every word the number of its text."""
        return np.repeat(np.arange(len(self.starts) - 1), self.counts)


#: Stands for a word that repeats the one before it.
AGAIN = "="


def split(texts: pa.Array, mark_repeats: bool = False) -> Words:
    """Lower-case words between ASCII white space; null texts have none.

    With ``mark_repeats`` a word equal to the one before it becomes ``AGAIN``.
    """
    parts = pc.ascii_split_whitespace(pc.utf8_lower(pc.fill_null(texts, "").cast(pa.large_string())))
    flat = parts.flatten()
    filled = pc.not_equal(flat, "")  # white space at an end leaves an empty part
    starts = np.asarray(parts.offsets, dtype=np.int64)
    starts = starts - starts[0]
    kept = np.concatenate([[0], np.cumsum(np.asarray(filled, dtype=np.int64))])
    coded = flat.filter(filled).dictionary_encode()
    words = Words(kept[starts], np.asarray(coded.indices, dtype=np.int64), coded.dictionary)
    if mark_repeats and len(words.codes):
        same = np.diff(words.codes, prepend=-1) == 0
        same[words.starts[:-1][words.counts > 0]] = False
        words.codes = np.where(same, len(words.vocabulary), words.codes)
        words.vocabulary = pa.concat_arrays([words.vocabulary, pa.array([AGAIN], words.vocabulary.type)])
    return words


def codepoints(vocabulary: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All characters of the words with one blank before each and one at the end, and where the blanks are."""
    joined = " " + " ".join(vocabulary.to_pylist()) + " "
    points = np.frombuffer(joined.encode("utf-32-le"), dtype=np.uint32).astype(np.uint64)
    lengths = np.asarray(pc.utf8_length(vocabulary), dtype=np.int64)
    return points, np.concatenate([[0], np.cumsum(lengths + 1)])


def word_hashes(vocabulary: pa.Array) -> np.ndarray:
    """A 64-bit hash of each word, the same in every batch."""
    if not len(vocabulary):
        return np.zeros(0, np.uint64)
    points, blanks = codepoints(vocabulary)
    place = np.arange(len(points)) - np.repeat(blanks, np.diff(np.append(blanks, len(points))))
    parts = mixed(points * STEP + place.astype(np.uint64))
    return mixed(np.add.reduceat(parts[:-1], blanks[:-1]))  # the blank at the end belongs to no word


def subwords(vocabulary: pa.Array, sizes: tuple[int, ...], buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """(word, bucket) of every word itself and of its character n-grams, word ends counting as characters."""
    if not len(vocabulary):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    points, blanks = codepoints(vocabulary)
    is_blank = np.zeros(len(points) + 1, np.int64)
    is_blank[blanks + 1] = 1
    word = np.cumsum(is_blank)[:-1] - 1  # of the character before: the blank in front of a word ends the last one
    words, found = [np.arange(len(vocabulary))], [word_hashes(vocabulary)]
    for n in sizes:
        last = len(points) - n
        if last < 0:
            continue
        grams = np.full(last + 1, np.uint64(n))
        for i in range(n):
            grams = grams * STEP + points[i : i + last + 1]
        # Characters 2 to n - 1 hold no blank: the gram lies in one word.
        inside = word[1 : last + 2] == word[n - 1 : n + last]
        if n == 2:
            inside = np.ones(last + 1, bool)
        of = word[1 : last + 2]
        inside &= (of >= 0) & (of < len(vocabulary)) & (points[1 : last + 2] != 32)
        words.append(of[inside])
        found.append(mixed(grams[inside]))
    return np.concatenate(words), (np.concatenate(found) % np.uint64(buckets)).astype(np.int64)
