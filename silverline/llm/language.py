"""Languages of texts, also of texts that mix them.

Every word is scored for every language by its character n-grams; the script
it is written in rules languages out.  The best path through the words, where
each change of language costs a penalty, labels the text span by span.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from silverline.llm.frames import map_arrow, sample_per_class
from silverline.llm.words import SLICE_BYTES, Words, codepoints, parts, slices, split, subwords

#: First code point of blocks of letters and the script written with them; "" holds no letters of one script.
SCRIPTS = (
    (0x0000, ""), (0x0041, "Latin"), (0x005B, ""), (0x0061, "Latin"), (0x007B, ""), (0x00AA, "Latin"), (0x00AB, ""),
    (0x00BA, "Latin"), (0x00BB, ""), (0x00C0, "Latin"), (0x0250, "Latin"), (0x02B0, ""), (0x0370, "Greek"),
    (0x0400, "Cyrillic"), (0x0530, "Armenian"), (0x0590, "Hebrew"), (0x0600, "Arabic"), (0x0700, "Syriac"),
    (0x0750, "Arabic"), (0x0780, ""), (0x0900, "Devanagari"), (0x0980, "Bengali"), (0x0A00, "Gurmukhi"),
    (0x0A80, "Gujarati"), (0x0B00, "Odia"), (0x0B80, "Tamil"), (0x0C00, "Telugu"), (0x0C80, "Kannada"),
    (0x0D00, "Malayalam"), (0x0D80, "Sinhala"), (0x0E00, "Thai"), (0x0E80, "Lao"), (0x0F00, "Tibetan"),
    (0x1000, "Myanmar"), (0x10A0, "Georgian"), (0x1100, "Hangul"), (0x1200, "Ethiopic"), (0x13A0, ""),
    (0x1780, "Khmer"), (0x1800, ""), (0x1E00, "Latin"), (0x1F00, "Greek"), (0x2000, ""), (0x3040, "Kana"),
    (0x3100, ""), (0x3400, "Han"), (0xA000, ""), (0xAC00, "Hangul"), (0xD7B0, ""), (0xF900, "Han"), (0xFB00, ""),
    (0x20000, "Han"), (0x323B0, ""),
)
NAMES = sorted({name for _, name in SCRIPTS})
UNKNOWN = "und"
BUCKETS = 1 << 16
SIZES = (2, 3, 4)
#: Words of texts whose path is found block by block.
LONG = 20_000


def scripts(vocabulary: pa.Array) -> np.ndarray:
    """For each word the place in ``NAMES`` of the script of its last letter; 0 if it has none."""
    return np.concatenate([np.zeros(0, np.int64), *map(_scripts_of_part, parts(vocabulary))])


def _scripts_of_part(vocabulary: pa.Array) -> np.ndarray:
    points, blanks = codepoints(vocabulary)
    block = np.searchsorted([first for first, _ in SCRIPTS], points.astype(np.int64), side="right") - 1
    found = np.array([NAMES.index(name) for _, name in SCRIPTS])[block]
    place = np.maximum.reduceat(np.where(found > 0, np.arange(len(points)), -1), blanks[:-1])
    return np.where(place >= 0, found[place], 0)


@dataclass
class Model:
    """``scores[b, l]``: how much an n-gram in bucket b speaks for language l; ``written[s, l]``: l uses script s."""

    languages: list[str]
    scores: np.ndarray
    written: np.ndarray
    penalty: float = 12.0

    def of_words(self, words: Words) -> np.ndarray:
        """Scores of every distinct word for every language; words without letters speak for none."""
        return np.concatenate([np.zeros((0, len(self.languages)), np.float32), *map(self._of_part, parts(words.vocabulary))])

    def _of_part(self, vocabulary: pa.Array) -> np.ndarray:
        n = len(vocabulary)
        owner, bucket = subwords(vocabulary, SIZES, BUCKETS)
        grams = np.maximum(np.bincount(owner, minlength=n), 1)
        out = np.stack([np.bincount(owner, self.scores[bucket, k], n) for k in range(len(self.languages))], axis=1)
        script = _scripts_of_part(vocabulary)
        allowed = self.written[script]
        out = 4 * out / grams[:, None] - np.where(allowed | ~allowed.any(1, keepdims=True), 0, self.penalty)
        return np.where(script[:, None] > 0, out, 0).astype(np.float32)

    def label(self, words: Words) -> np.ndarray:
        """The language, as a place in ``languages``, of every word."""
        each = self.of_words(words)[words.codes]
        n = len(words.counts)
        text_of = words.text_of
        total = np.stack([np.bincount(text_of, each[:, k], n) for k in range(len(self.languages))], axis=1)
        best = total.argmax(1)
        labels = best[text_of]
        mixed = np.flatnonzero(self._may_switch(each, labels, text_of, n))
        for i in mixed[words.counts[mixed] > LONG]:
            text = slice(words.starts[i], words.starts[i + 1])
            labels[text] = best_path_by_blocks(each[text], self.penalty)
        mixed = mixed[words.counts[mixed] <= LONG]
        if len(mixed):
            place = np.concatenate([np.arange(words.starts[i], words.starts[i + 1]) for i in mixed])
            labels[place] = best_path(each[place], words.counts[mixed], self.penalty)
        return labels

    def _may_switch(self, each: np.ndarray, labels: np.ndarray, text_of: np.ndarray, n: int) -> np.ndarray:
        """Texts in which some stretch speaks for another language by more than half the penalty.

        In all others one language throughout is the best path: n changes make
        at most n + 1 stretches in other languages, which must gain more than n
        penalties together, so one of them gains more than half a penalty.
        """
        out = np.zeros(n, bool)
        if not len(each):
            return out
        own = np.take_along_axis(each, labels[:, None], 1)[:, 0].astype(np.float64)
        for k in range(each.shape[1]):
            gain = np.cumsum(each[:, k] - own)
            before = np.concatenate([[0.0], gain[:-1]])
            apart = np.ptp(np.append(before, gain[-1])) + 1  # keeps the minimum from passing into the next text
            low = np.minimum.accumulate(before - text_of * apart) + text_of * apart
            out[text_of[gain - low > self.penalty / 2]] = True
        return out


def best_path(scores: np.ndarray, counts: np.ndarray, penalty: float) -> np.ndarray:
    """The labels of highest total score less ``penalty`` per change (Viterbi), for texts of ``counts`` words in a row.

    All texts advance together by one word a step.
    """
    order = np.argsort(-counts, kind="stable")
    first, length = (np.cumsum(counts) - counts)[order], counts[order]
    longest = int(length[0])
    live = np.searchsorted(-length, -np.arange(longest), side="left")  # texts longer than t
    state = np.zeros((len(counts), scores.shape[1]))
    back = np.empty(scores.shape, np.int16)
    own = np.arange(scores.shape[1], dtype=np.int16)
    for t in range(longest):
        m = live[t]
        now = state[:m]
        top = now.argmax(1)
        switched = now.max(1)[:, None] - penalty
        back[first[:m] + t] = np.where(now >= switched, own, top[:, None])
        state[:m] = np.maximum(now, switched) + scores[first[:m] + t]
    labels = np.empty(len(scores), np.int64)
    at = state.argmax(1)
    for t in range(longest - 1, -1, -1):
        m = live[t]
        rows = first[:m] + t
        labels[rows] = at[:m]
        at[:m] = back[rows, at[:m]]
    return labels


def best_path_by_blocks(scores: np.ndarray, penalty: float) -> np.ndarray:
    """The labels of highest total score less ``penalty`` per change, for one long text.

    The text is cut into as many blocks as each has words.  All blocks advance
    together, first from every label they could begin with.  Their results,
    joined from block to block, tell the scores that each one really begins with.
    """
    words, n = scores.shape
    size = int(np.ceil(np.sqrt(words)))
    count = -(-words // size)
    steps = np.zeros((size, count, n))
    padded = np.zeros((size * count, n))
    padded[:words] = scores
    steps[:] = padded.reshape(count, size, n).transpose(1, 0, 2)

    through = np.broadcast_to(np.where(np.eye(n, dtype=bool), 0, -np.inf), (count, n, n))
    for step in steps:
        through = np.maximum(through, through.max(2, keepdims=True) - penalty) + step[:, None, :]
    state = np.zeros((count, n))
    for k in range(1, count):
        state[k] = (state[k - 1][:, None] + through[k - 1]).max(0)

    own, back = np.arange(n, dtype=np.int16), np.empty(steps.shape, np.int16)
    for t, step in enumerate(steps):
        switched = state.max(1, keepdims=True) - penalty
        back[t] = np.where(state >= switched, own, state.argmax(1)[:, None])
        state = np.maximum(state, switched) + step
    # The labels of each block for every label it could end with; the next block tells with which it does.
    at, ending = np.tile(own, (count, 1)), np.empty(steps.shape, np.int16)
    for t in range(size - 1, -1, -1):
        ending[t] = at
        at = np.take_along_axis(back[t], at.astype(np.int64), 1)
    labels, last = np.empty((count, size), np.int64), int(state[-1].argmax())
    for k in range(count - 1, -1, -1):
        labels[k] = ending[:, k, last]
        last = int(at[k, last])
    return labels.ravel()[:words]


def model_of(counted: pa.Table) -> Model:
    """The model from ``counted``: lang, place and times, where places from ``BUCKETS`` on stand for scripts.

    Every language weighs the same.
    """
    names = sorted(set(counted["lang"].to_pylist())) or [UNKNOWN]
    counts = np.zeros((BUCKETS + len(NAMES), len(names)))
    of = np.asarray(pc.index_in(counted["lang"].combine_chunks(), pa.array(names)))
    counts[np.asarray(counted["place"]), of] = np.asarray(counted["times"])
    grams, used = counts[:BUCKETS], counts[BUCKETS:]
    share = np.log((grams + 0.5) / (grams.sum(0) + 0.5 * BUCKETS))
    return Model(names, (share - share.mean(1, keepdims=True)).astype(np.float32), used > 0.01 * used[1:].sum(0))


def learn(labelled: DataFrame, per_language: int = 1500, longest: int = 20_000) -> Model:
    """Learn from the texts and non-null lang of ``labelled`` (doc_id, text, lang).

    The sample is bounded: ``per_language`` texts of each language, of which
    each counts up to ``longest`` characters.  Spark counts their n-grams, so
    only one number per language and bucket reaches the driver.
    """
    sample = sample_per_class(labelled.select("doc_id", "lang"), labelled, "lang", per_language, longest)

    def run(batches):
        for rows in slices(batches):
            language = rows.column("lang").dictionary_encode()
            for k in range(len(language.dictionary)):
                words = split(rows.column("text").filter(pc.equal(language.indices, k)))
                times = np.bincount(words.codes, minlength=len(words.vocabulary))
                found = np.zeros(BUCKETS + len(NAMES))
                for part in parts(words.vocabulary):
                    owner, bucket = subwords(part, SIZES, BUCKETS)
                    own, times = times[: len(part)], times[len(part) :]
                    found += np.bincount(np.concatenate([bucket, BUCKETS + _scripts_of_part(part)]), np.concatenate([own[owner], own]), len(found))
                place = np.flatnonzero(found)
                names = language.dictionary.take(pa.array(np.full(len(place), k)))
                yield pa.RecordBatch.from_arrays([names, pa.array(place), pa.array(found[place].astype(np.int64))], ["lang", "place", "times"])

    counted = map_arrow(sample.select("lang", "text"), run, "lang string, place bigint, times bigint")
    return model_of(counted.groupBy("lang", "place").agg(F.sum("times").alias("times")).toArrow())


SPANS = "array<struct<lang: string, start: int, words: int>>"


def identify(docs: DataFrame, model: Model, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The languages of every text.

    Returns id, lang (the language of most words with letters), score (their
    share) and spans: the language of each stretch, its first word from 0 and
    its number of words.  Texts that are null or hold no letter are ``und``
    with score 0 and no spans.  If no language was learned, every text is ``und``.
    """
    span = pa.struct([("lang", pa.string()), ("start", pa.int32()), ("words", pa.int32())])
    names = pa.array([*model.languages, UNKNOWN], pa.string())

    def run(batches):
        for rows in slices(batches, text_col, _slice_bytes(model)):
            winner, share, labels, words = _labelled(rows.column(text_col), model)
            text_of = words.text_of
            new = np.ones(len(labels), bool)
            new[1:] = (np.diff(labels) != 0) | (np.diff(text_of) != 0)
            begins = np.flatnonzero(new)
            runs = pa.StructArray.from_arrays(
                [
                    names.take(pa.array(labels[begins])),
                    pa.array(begins - words.starts[text_of[begins]], pa.int32()),
                    pa.array(np.diff(np.append(begins, len(labels))), pa.int32()),
                ],
                fields=list(span),
            )
            offsets = pa.array(np.searchsorted(begins, words.starts), pa.int32())
            yield pa.RecordBatch.from_arrays(
                [rows.column(id_col), names.take(pa.array(winner)), pa.array(share), pa.ListArray.from_arrays(offsets, runs)],
                [id_col, "lang", "score", "spans"],
            )

    narrow = docs.select(id_col, F.col(text_col))
    kind = narrow.schema[0].dataType.simpleString()
    return map_arrow(narrow, run, f"`{id_col}` {kind}, lang string, score double, spans {SPANS}")


def identified(docs: DataFrame, model: Model, text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` in whose text a language is found, with all their columns."""

    def run(batches):
        for rows in slices(batches, text_col, _slice_bytes(model)):
            found, _, _, _ = _labelled(rows.column(text_col), model)
            yield rows.filter(pa.array(found < len(model.languages)))

    # Without labelled texts all languages are unknown.
    return docs.limit(0) if model.languages == [UNKNOWN] else map_arrow(docs, run, docs.schema)


def _slice_bytes(model: Model) -> int:
    return SLICE_BYTES * 4 // max(8, len(model.languages))


def _labelled(texts: pa.Array, model: Model) -> tuple[np.ndarray, np.ndarray, np.ndarray, Words]:
    """For each text its main language (the number of languages if it has no letter) and that one's share; the labels of all words, and the words."""
    lettered = np.asarray(pc.fill_null(pc.match_substring_regex(texts, r"\p{L}"), False))
    words = split(pc.if_else(pa.array(lettered), texts, pa.scalar(None, texts.type)))
    labels, text_of, n = model.label(words), words.text_of, len(lettered)
    counted = (scripts(words.vocabulary) > 0)[words.codes]
    votes = np.zeros((n, len(model.languages)))
    for k in range(len(model.languages)):
        votes[:, k] = np.bincount(text_of, counted & (labels == k), n)
    return np.where(lettered, votes.argmax(1), len(model.languages)), votes.max(1) / np.maximum(votes.sum(1), 1), labels, words
