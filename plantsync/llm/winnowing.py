"""Document fingerprints by winnowing.

Every run of ``GRAM`` code points is hashed; of each ``WINDOW`` consecutive
hashes the smallest is kept, the rightmost one on ties, with its position. Two
texts that share a passage of at least ``GRAM + WINDOW - 1`` code points
therefore share a fingerprint entry from it, and noise shorter than ``GRAM``
never matches.

A fingerprint is a base64 string of 5-byte entries: the 32-bit hash, then the
distance in code points from the entry before (from the text's start for the
first). Equal texts have equal fingerprints. A text shorter than a gram has one
entry for all of it; an empty or null text has the empty fingerprint, which is
like itself only.
"""

from __future__ import annotations

import binascii

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType

from plantsync.llm.text import mix, slices, utf8

GRAM = 20
WINDOW = 41
_ENTRY = 5
_BASE = 0x9E3779B97F4A7C15 | 1


def _gram_hashes(points: np.ndarray, gram: int) -> np.ndarray:
    """Rolling hashes of all runs of ``gram`` code points, joined from runs of 1, 2, 4, ... points."""
    power = lambda n: np.uint64(pow(_BASE, n, 1 << 64))
    run, size = mix(points.astype(np.uint64) + np.uint64(1)), 1
    out, done = None, 0
    while True:
        if gram & size:
            # what is joined already stands after this run
            out = run if out is None else run[: len(out) - size] * power(done) + out[size:]
            done += size
        if done == gram:
            return mix(out)
        run = run[:-size] * power(size) + run[size:]
        size *= 2


def window_minima(keys: np.ndarray, window: int) -> np.ndarray:
    """The least of each ``window`` consecutive keys."""
    size = 1
    while size * 2 <= window:
        keys = np.minimum(keys[:-size], keys[size:])
        size *= 2
    rest = window - size
    return np.minimum(keys[: len(keys) - rest], keys[rest:]) if rest else keys


def winnow(texts: pa.Array, gram: int = GRAM, window: int = WINDOW) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes and positions of the chosen grams of a slice of texts, and where each text's entries begin."""
    data, byte_offsets = utf8(texts)
    points = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), np.uint32)
    offsets = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])[byte_offsets]
    sizes = np.diff(offsets)
    # Room after each text keeps every window inside it.
    room = gram + window
    starts = offsets[:-1] + room * np.arange(len(sizes))
    padded = np.zeros(len(points) + room * (len(sizes) + 1), np.uint32)
    padded[np.arange(len(points)) + np.repeat(room * np.arange(len(sizes)), sizes)] = points
    hashes = _gram_hashes(padded, gram) >> np.uint64(32)
    grams = np.where(sizes > 0, np.maximum(sizes - gram + 1, 1), 0)

    def spans(counts: np.ndarray) -> np.ndarray:  # starts[i], starts[i] + 1, ... counts[i] of them
        return np.arange(counts.sum()) + np.repeat(starts - np.cumsum(counts) + counts, counts)

    keys = np.full(len(hashes), np.iinfo(np.uint64).max, np.uint64)
    at = spans(grams)
    # A smaller low half for a later position: on equal hashes the rightmost wins.
    keys[at] = (hashes[at] << np.uint64(32)) | (np.uint64(0xFFFFFFFF) - at.astype(np.uint64))
    windows = np.where(grams > 0, np.maximum(grams - window + 1, 1), 0)
    chosen = window_minima(keys, window)[spans(windows)]
    text = np.repeat(np.arange(len(sizes)), windows)
    new = np.ones(len(chosen), bool)
    new[1:] = chosen[1:] != chosen[:-1]
    chosen, text = chosen[new], text[new]
    positions = (np.uint64(0xFFFFFFFF) - (chosen & np.uint64(0xFFFFFFFF))).astype(np.int64) - starts[text]
    return (chosen >> np.uint64(32)).astype(np.uint32), positions, np.searchsorted(text, np.arange(len(sizes) + 1))


@F.arrow_udf(StringType())
def _fingerprints(texts: pa.Array) -> pa.Array:
    out: list[str] = []
    for part in slices(texts):
        hashes, positions, offsets = winnow(part)
        gaps = np.diff(positions, prepend=0)
        first = offsets[:-1][np.diff(offsets) > 0]
        gaps[first] = positions[first]
        entries = np.empty((len(hashes), _ENTRY), np.uint8)
        entries[:, :4] = hashes.astype("<u4").view(np.uint8).reshape(-1, 4)
        entries[:, 4] = gaps
        body = entries.tobytes()
        out += (
            binascii.b2a_base64(body[_ENTRY * a : _ENTRY * b], newline=False).decode()
            for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist())
        )
    return pa.array(out, pa.string())


def _hash_set(fingerprint: str) -> set[int]:
    entries = np.frombuffer(binascii.a2b_base64(fingerprint), np.uint8).reshape(-1, _ENTRY)
    return set(np.ascontiguousarray(entries[:, :4]).view("<u4").ravel().tolist())


@F.arrow_udf(DoubleType())
def _likeness(left: pa.Array, right: pa.Array) -> pa.Array:
    out = []
    for a, b in zip(left.to_pylist(), right.to_pylist()):
        if a is None or b is None:
            out.append(None)
        elif a == b:
            out.append(1.0)
        else:
            a, b = _hash_set(a), _hash_set(b)
            shared = len(a & b)
            out.append(shared / (len(a) + len(b) - shared))
    return pa.array(out, pa.float64())


def fingerprint(text: Column) -> Column:
    """The winnowing fingerprint of a whole text."""
    return _fingerprints(text)


def likeness(left: Column, right: Column) -> Column:
    """Share of the hashes of two fingerprints that both have, from 0 to 1; null if either is null."""
    return _likeness(left, right)
