"""Texts rearranged for fill-in-the-middle training.

Two cuts divide a text into prefix, middle and suffix.  The middle moves to the
end, and markers tell the parts apart, so a model learns to write the middle
from what surrounds it.

A batch of texts is moved as one array of bytes.  The difference array of the
displacements holds a number only where a part begins; its running sum tells
every byte how far to move.  The same sum, taken backwards, restores the texts.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from silverline.llm.frames import map_arrow
from silverline.llm.words import slices

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
#: Text bytes that are moved at once; a single longer text is taken alone.
MOVED_BYTES = 4 << 20


def _bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts, and where each text begins, with the end of the last."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    begins = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[begins[0] : begins[-1]]
    return data, begins - begins[0]


def _texts(data: np.ndarray, begins: np.ndarray) -> pa.Array:
    """The inverse of ``_bytes``."""
    return pa.LargeStringArray.from_buffers(len(begins) - 1, pa.py_buffer(begins.astype(np.int64)), pa.py_buffer(data)).cast(pa.string())


def _places(begins: np.ndarray, moved: np.ndarray, size: int) -> np.ndarray:
    """For each of ``size`` bytes its new place.

    ``begins`` are the first bytes of parts in rising order, and ``moved``
    their new places.  Empty parts begin where the next one does.
    """
    kind = np.int32 if max(size, int(moved.max(initial=0))) < 2**30 else np.int64
    shift = np.zeros(size + 1, kind)
    np.add.at(shift, begins, np.diff(moved - begins, prepend=0).astype(kind))
    place = np.cumsum(shift[:size], dtype=kind)
    place += np.arange(size, dtype=kind)
    return place


def _layout(begins: np.ndarray, cuts: np.ndarray, form: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where texts begin in the output, where their parts go (a row per text) and where markers P, S and M stand."""
    marked = form != "plain"
    out = begins + 9 * np.concatenate([[0], np.cumsum(marked)])
    ends = np.column_stack([begins[:-1], cuts, begins[1:]])
    prefix, middle, suffix = np.diff(ends, axis=1).T
    first, suffix_leads = out[:-1], form == "spm"
    # psm: P prefix S suffix M middle; spm: S suffix P prefix M middle.
    p = first + np.where(suffix_leads, 3 + suffix, 0)
    s = first + np.where(suffix_leads, 0, 3 + prefix)
    m = first + 6 + prefix + suffix
    parts = np.column_stack([p + 3, m + 3, s + 3])
    parts[~marked] = ends[~marked, :3] + (first - begins[:-1])[~marked, None]
    return out, parts, np.column_stack([p, s, m])[marked]


def _cut(data: np.ndarray, begins: np.ndarray, draws: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Units per text, the bytes where prefix and middle end, and their sizes in characters (two columns each)."""
    lead = (data & 0xC0) != 0x80  # the first byte of a character
    letter = ((data | 0x20) - ord("a")).astype(np.uint8) < 26
    inner = np.zeros(len(data), bool)  # a letter that continues a run
    inner[1:] = letter[1:] & letter[:-1]
    inner[begins[:-1][begins[:-1] < len(data)]] = False
    units = np.append(np.flatnonzero(lead & ~inner), len(data))
    first = np.searchsorted(units, begins)
    n = np.diff(first)
    at = np.sort(draws % (n + 1)[:, None], axis=1)
    # A cut after the last unit is the end of the text, where the next one begins.
    cuts = np.where(at == n[:, None], begins[1:, None], units[np.minimum(first[:-1, None] + at, len(units) - 1)])
    characters = np.concatenate([[0], np.cumsum(lead, dtype=np.int64)])
    return n, cuts, np.diff(characters[np.column_stack([begins[:-1], cuts])], axis=1)


def rearrange(
    docs: DataFrame, seed: int = 1, percent: int = 90, suffix_first: int = 20, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Move the middle of every text to its end.

    A text is cut between units: a run of the letters A to Z is one, every
    other character is one of its own.  Cuts and form follow from ``seed`` and
    the id, so a rerun gives the same rows.  Of all texts ``percent`` in a
    hundred are rearranged, and of those ``suffix_first`` in a hundred have
    form ``spm`` (suffix, prefix, middle), the others ``psm``.  The rest, empty
    texts and texts that hold a marker stay as they are, with form ``plain``.

    Returns id, n (units), form, prefix_chars and middle_chars (null for
    ``plain``) and output.  Null texts count as empty, null ids as an empty
    id; repeated rows are rearranged alike.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id_col).cast("string"), F.lit(""))), 256)
    draw = lambda i: F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("bigint")
    holds: Column = text.contains(PREFIX) | text.contains(SUFFIX) | text.contains(MIDDLE)
    form = F.when((text == "") | holds | (draw(2) % 100 >= percent), "plain").when(draw(3) % 100 < suffix_first, "spm").otherwise("psm")
    markers = np.frombuffer((PREFIX + SUFFIX + MIDDLE).encode(), np.uint8)

    def run(batches):
        for rows in slices(batches, "text", MOVED_BYTES):
            data, begins = _bytes(rows.column("text"))
            form = np.array(rows.column("form").to_pylist(), dtype=object)
            n, cuts, sizes = _cut(data, begins, np.column_stack([rows.column("first"), rows.column("second")]))
            out, parts, places = _layout(begins, cuts, form)
            moved = np.empty(out[-1], np.uint8)
            moved[_places(np.column_stack([begins[:-1], cuts]).ravel(), parts.ravel(), len(data))] = data
            moved[(places[:, :, None] + np.arange(3)).reshape(len(places), 9)] = markers
            plain = form == "plain"
            yield pa.RecordBatch.from_arrays(
                [rows.column("id"), pa.array(n), rows.column("form"), *(pa.array(x, mask=plain) for x in sizes.T), _texts(moved, out)],
                ["id", "n", "form", "prefix_chars", "middle_chars", "output"],
            )

    narrow = docs.select(F.col(id_col).alias("id"), text.alias("text"), form.alias("form"), draw(0).alias("first"), draw(1).alias("second"))
    kind = narrow.schema[0].dataType.simpleString()
    moved = map_arrow(narrow, run, f"id {kind}, n bigint, form string, prefix_chars bigint, middle_chars bigint, output string")
    return moved.withColumnRenamed("id", id_col)


def restore(moved: DataFrame, text_col: str = "text") -> DataFrame:
    """``moved`` with the original texts in ``text_col``, rebuilt from its columns output and form alone.

    A null output gives an empty text.
    """

    def run(batches):
        for rows in slices(batches, "output", MOVED_BYTES):
            data, out = _bytes(rows.column("output"))
            form = np.array(rows.column("form").to_pylist(), dtype=object)
            marked, first, size = form != "plain", out[:-1], np.diff(out)
            # Parts hold no marker, so the first of each kind is the one that was written.
            p, s, m = (np.asarray(pc.fill_null(pc.find_substring(rows.column("output"), x), 0), dtype=np.int64) for x in (PREFIX, SUFFIX, MIDDLE))
            prefix = np.where(form == "spm", m, s) - p - 3
            suffix = np.where(form == "spm", p, m) - s - 3
            begins = np.concatenate([[0], np.cumsum(size - 9 * marked)])
            cuts = np.column_stack([begins[:-1] + prefix, begins[1:] - suffix])
            cuts[~marked] = begins[1:][~marked, None]
            parts = first[:, None] + np.column_stack([p, m, s]) + 3
            parts[~marked] = first[~marked, None] + np.column_stack([np.zeros_like(size), size, size])[~marked]
            place = _places(np.column_stack([begins[:-1], cuts]).ravel(), parts.ravel(), int(begins[-1]))
            yield pa.RecordBatch.from_arrays([*rows.columns, _texts(data[place], begins)], [*rows.schema.names, text_col])

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in moved.schema)
    return map_arrow(moved, run, f"{fields}, `{text_col}` string")
