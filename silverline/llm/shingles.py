"""Weighted word shingles of texts, their probability-Jaccard sketches and what two texts share."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from silverline.llm.words import STEP, mixed, split, word_hashes


@dataclass
class Shingles:
    """Distinct shingles of some texts: ``text`` in rising order, hash ``value`` and ``weight``.

    A shingle that occurs n times weighs 1 + ln(n), so a line repeated over
    and over does not outweigh the rest of its text.
    """

    text: np.ndarray
    value: np.ndarray
    weight: np.ndarray
    whole: np.ndarray  # for each text a hash of all its words in order


def shingles(texts: pa.Array, size: int) -> Shingles:
    """Runs of ``size`` lower-case words; a shorter text is one shingle, a text without words has none."""
    words = split(texts)
    hashes = word_hashes(words.vocabulary)[words.codes]
    counts, text_of = words.counts, words.text_of
    place = np.arange(len(hashes)) - words.starts[:-1][text_of]
    whole = np.zeros(len(counts), np.uint64)
    filled = counts > 0
    if len(hashes):
        whole[filled] = mixed(np.add.reduceat(mixed(hashes + place.astype(np.uint64) * STEP), words.starts[:-1][filled]))
    value = np.zeros(len(hashes), np.uint64)
    for i in range(min(size, len(hashes))):
        value[: len(hashes) - i] = value[: len(hashes) - i] * STEP + hashes[i:]
    starts = place + size <= counts[text_of]
    short = filled & (counts < size)
    first = words.starts[:-1][short]
    starts[first] = True
    value[first] = whole[short]
    text, value = text_of[starts], mixed(value[starts])
    order = np.lexsort((value, text))
    text, value = text[order], value[order]
    new = np.ones(len(text), bool)
    new[1:] = (np.diff(text) != 0) | (value[1:] != value[:-1])
    at = np.flatnonzero(new)
    return Shingles(text[at], value[at], 1 + np.log(np.diff(np.append(at, len(text)))), whole)


def sketch(found: Shingles, texts: int, registers: int) -> np.ndarray:
    """ProbMinHash: ``registers`` sampled shingles of each text.

    Two texts agree in a register with the probability Jaccard similarity of
    their weighted shingles.  Every shingle sends arrivals to random registers
    as a Poisson process with its weight as the rate, and a register keeps the
    shingle that arrives first.  A shingle stops once it is later than all
    registers of its text.
    """
    out = np.zeros((texts, registers), np.uint64)
    total = np.bincount(found.text, found.weight, texts)
    todo, patience = total > 0, 3.0
    while todo.any():
        # By this time nearly every text has had an arrival in every register; the others start again with more.
        horizon = np.where(todo, registers * (np.log(registers) + patience) / np.maximum(total, 1), 0)
        first = np.repeat(horizon, registers)
        sample = np.zeros(texts * registers, np.uint64)
        alive = np.flatnonzero(todo[found.text])
        text, value, weight = found.text[alive], found.value[alive], found.weight[alive]
        time, step = np.zeros(len(alive)), 0
        while len(text):
            step += 1
            bits = mixed(value + STEP * np.array([step], np.uint64))
            time = time - np.log(((bits >> np.uint64(12)).astype(np.float64) + 0.5) / 2.0**52) / weight
            live = time < horizon[text]
            text, value, weight, time, bits = text[live], value[live], weight[live], time[live], bits[live]
            register = text * registers + (mixed(bits) % np.uint64(registers)).astype(np.int64)
            np.minimum.at(first, register, time)
            won = first[register] == time
            sample[register[won]] = value[won]
            if step & (step - 1) == 0:  # after 1, 2, 4, ... arrivals
                horizon = np.minimum(horizon, first.reshape(texts, registers).max(1))
        full = sample.reshape(texts, registers)
        done = todo & (full != 0).all(1)
        out[done] = full[done]
        todo, patience = todo & ~done, patience * 2
    return out


def in_both(a: Shingles, b: Shingles, pairs: int) -> np.ndarray:
    """How many distinct shingles text i of ``a`` and text i of ``b`` share, for each of ``pairs``."""
    text, value = np.concatenate([a.text, b.text]), np.concatenate([a.value, b.value])
    order = np.lexsort((value, text))
    text, value = text[order], value[order]
    return np.bincount(text[1:][(np.diff(text) == 0) & (np.diff(value) == 0)], minlength=pairs)
