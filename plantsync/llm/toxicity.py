"""Toxic spans and document scores from a linear-chain conditional random field.

Words (runs of letters) are tagged 0 or 1. A tag's potential comes from the
word, lower-cased, and from its first four and five bytes, which inflected forms
share; neighbouring tags have potentials too. ``train`` needs tagged words. It gets
them from labelled documents: in those marked toxic, the words whose features occur
in toxic documents far more often than chance allows are tagged 1, all others 0.
Forward-backward marginals of the tags become a score for each document and the
places of the offending words.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, IntegerType, StructField, StructType

from plantsync.llm.text import Words, bound_batches, find_words, hash_ngrams, hash_words, lower_ascii, slices, utf8

#: Words that one chain covers; longer texts are a row of chains, which pass their messages on.
CHAIN = 64
_TABLE_BITS = 21
_PREFIXES = (4, 5)
#: Log-odds by which a feature's documents must exceed chance to mark words.
_EVIDENCE = 9.0


class Model(NamedTuple):
    """Weights of hashed features, the bias of tag 1, and the potentials of tag pairs."""

    weights: np.ndarray
    bias: float
    pairs: np.ndarray


def _read_words(texts: pa.Array) -> tuple[Words, np.ndarray]:
    """The words of a slice, and the table cells of each one's features (one row per kind)."""
    data, offsets = utf8(texts)
    letters = ((data | 32) >= 97) & ((data | 32) <= 122) | (data >= 128)
    words = find_words(lower_ascii(data), offsets, letters)
    kinds = [hash_words(words)]
    for size in _PREFIXES:
        kinds.append(hash_words(words._replace(ends=np.minimum(words.ends, words.starts + size))) + np.uint64(size))
    return words, np.stack([(k * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - _TABLE_BITS) for k in kinds]).astype(np.int64)


def _chains(words: Words) -> tuple[np.ndarray, int]:
    """Each word's place in a table of chains (CHAIN columns), where no chain crosses into the next text."""
    counts = np.diff(words.offsets)
    rows = -(-counts // CHAIN)
    first = np.cumsum(rows) - rows
    return np.arange(len(words.starts)) + np.repeat(first * CHAIN - words.offsets[:-1], counts), int(rows.sum())


def _potentials(scores: np.ndarray) -> np.ndarray:
    return np.stack([np.ones_like(scores), np.exp(np.clip(scores, -30, 30))], axis=-1)


def _messages(scores: np.ndarray, real: np.ndarray, pairs: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """What each chain learns from those before and after it in its text, where ``rows`` has the chains of each text.

    Every chain is reduced to one matrix between its two ends, and the messages run along those.
    """
    link, local = np.exp(pairs), _potentials(scores)
    before, after = np.ones((scores.shape[1], 2)), np.ones((scores.shape[1], 2))
    if rows.max(initial=0) < 2:
        return before, after
    across = np.eye(2) * local[0][:, None, :]
    for t in range(1, len(scores)):
        step = (across @ link) * local[t][:, None, :]
        across = np.where(real[t][:, None, None], step / step.sum((-1, -2), keepdims=True), across)
    first = np.cumsum(rows) - rows
    for j in range(1, rows.max()):
        at = (first + j)[rows > j]
        message = np.einsum("ci,cij->cj", before[at - 1], across[at - 1]) @ link
        before[at] = message / message.sum(-1, keepdims=True)
    for j in range(rows.max() - 2, -1, -1):
        at = (first + j)[rows > j + 1]
        message = np.einsum("cij,cj->ci", across[at + 1], after[at + 1]) @ link.T
        after[at] = message / message.sum(-1, keepdims=True)
    return before, after


def _marginals(
    scores: np.ndarray, real: np.ndarray, pairs: np.ndarray, before: np.ndarray | float = 1.0, after: np.ndarray | float = 1.0
) -> tuple[np.ndarray, np.ndarray]:
    """Probability of tag 1 at each place of (CHAIN, chains), and the expected number of each pair of tags."""
    length, chains = scores.shape
    link, local = np.exp(pairs), _potentials(scores)
    ahead, back = np.empty((length, chains, 2)), np.ones((length, chains, 2))
    ahead[0] = before * local[0]
    ahead[0] /= ahead[0].sum(-1, keepdims=True)
    back[-1] = after
    for t in range(1, length):
        step = (ahead[t - 1] @ link) * local[t]
        ahead[t] = step / step.sum(-1, keepdims=True)
    for t in range(length - 2, -1, -1):
        step = (back[t + 1] * local[t + 1]) @ link.T
        # What stands after a chain's last word says nothing about it.
        back[t] = np.where(real[t + 1, :, None], step / step.sum(-1, keepdims=True), 1.0)
    both = ahead * back
    marginals = both[..., 1] / both.sum(-1)
    joint = ahead[:-1, :, :, None] * link * (local[1:] * back[1:])[:, :, None, :]
    joint /= joint.sum((-1, -2), keepdims=True)
    return marginals, (joint * real[1:, :, None, None]).sum((0, 1))


def _lay_out(values: np.ndarray, places: np.ndarray, chains: int) -> np.ndarray:
    table = np.zeros(chains * CHAIN, values.dtype)
    table[places] = values
    return table.reshape(chains, CHAIN).T


def _without_near_copies(texts: list[str]) -> list[int]:
    """Texts to keep so that none has one of its four least 5-word hashes from an earlier one."""
    seen: set[tuple[int, int]] = set()
    out = []
    for i, text in enumerate(texts):
        data, offsets = utf8(pa.array([text]))
        words = find_words(data, offsets)
        grams, _ = hash_ngrams(hash_words(words), words.offsets, 5)
        least = {(k, int((grams * np.uint64(2 * k + 3)).min())) for k in range(4)} if len(grams) else set()
        if not least & seen:
            out.append(i)
        seen |= least
    return out


def _tag(cells: np.ndarray, text_of_word: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """Tag 1 for words of toxic documents with a feature that toxic documents have beyond chance."""
    base = np.clip(toxic.mean(), 1e-6, 1 - 1e-6)
    marks = np.zeros(cells.shape[1], bool)
    for kind in cells:
        pairs = np.unique(kind * len(toxic) + text_of_word)
        cell, doc = pairs // len(toxic), pairs % len(toxic)
        all_docs = np.bincount(cell, minlength=1 << _TABLE_BITS)
        share = np.bincount(cell, toxic[doc], 1 << _TABLE_BITS) / np.maximum(all_docs, 1)
        inner = np.clip(share, 1e-9, 1 - 1e-9)
        excess = all_docs * (inner * np.log(inner / base) + (1 - inner) * np.log((1 - inner) / (1 - base)))
        marks |= ((share > 0.9) & (excess > _EVIDENCE))[kind]
    return marks & toxic[text_of_word].astype(bool)


def train(texts: list[str], toxic: list[int], rounds: int = 40, rate: float = 0.5) -> Model:
    """Fit the field to labelled texts by gradient ascent with a step size for each weight (Adagrad)."""
    weights, bias, pairs = np.zeros(1 << _TABLE_BITS), -4.0, np.zeros((2, 2))
    kept = _without_near_copies(texts)
    labels = np.array([toxic[i] for i in kept], float)
    if not len(labels) or labels.min() == labels.max():
        return Model(weights.astype(np.float32), bias, pairs)
    words, cells = _read_words(pa.array([texts[i] for i in kept]))
    tags = _tag(cells, words.text_of_word(), labels).astype(float)
    places, chains = _chains(words)
    real = _lay_out(np.ones(len(tags), bool), places, chains)
    table = _lay_out(tags, places, chains).astype(int)
    seen_pairs = np.bincount((2 * table[:-1] + table[1:])[real[1:]], minlength=4).reshape(2, 2)
    used, compact = np.unique(cells, return_inverse=True)
    compact = compact.reshape(cells.shape)
    w, w_sum, b_sum, p_sum = np.zeros(len(used)), np.full(len(used), 1e-3), 1e-3, np.full((2, 2), 1e-3)
    for _ in range(rounds):
        marginals, expected = _marginals(_lay_out(w[compact].sum(0) + bias, places, chains), real, pairs)
        error = tags - marginals.T.reshape(-1)[places]
        slope = sum(np.bincount(kind, error, len(used)) for kind in compact) - 0.01 * w
        w_sum += slope**2
        w += rate * slope / np.sqrt(w_sum)
        b_sum += error.sum() ** 2
        bias += rate * error.sum() / np.sqrt(b_sum)
        p_slope = seen_pairs - expected - 0.01 * pairs
        p_sum += p_slope**2
        pairs = pairs + rate * p_slope / np.sqrt(p_sum)
    weights[used] = w
    return Model(weights.astype(np.float32), float(bias), pairs)


def tag_texts(texts: pa.Array, model: Model) -> Iterator[tuple[float, list[dict[str, int]]]]:
    """Score and offending spans of each text of a slice."""
    words, cells = _read_words(texts)
    marginals = np.zeros(0)
    if len(words.starts):
        places, chains = _chains(words)
        real = _lay_out(np.ones(len(places), bool), places, chains)
        scores = _lay_out(model.weights[cells].sum(0).astype(float) + model.bias, places, chains)
        messages = _messages(scores, real, model.pairs, -(-np.diff(words.offsets) // CHAIN))
        marginals = _marginals(scores, real, model.pairs, *messages)[0].T.reshape(-1)[places]
    # The fourth power keeps the faint suspicions of a long text from adding up.
    clean = np.concatenate([[0.0], np.cumsum(np.log1p(-np.minimum(marginals, 1 - 1e-9) ** 4))])[words.offsets]
    hits = np.flatnonzero(marginals >= 0.5)
    characters = np.concatenate([[0], np.cumsum((words.data & 0xC0) != 0x80)]) if len(hits) else None
    bounds = np.searchsorted(hits, words.offsets)
    for i, score in enumerate(1 - np.exp(np.diff(clean))):
        spans = [
            {
                "start": int(characters[words.starts[h]] - characters[words.text_offsets[i]]),
                "end": int(characters[words.ends[h]] - characters[words.text_offsets[i]]),
            }
            for h in hits[bounds[i] : bounds[i + 1]]
        ]
        yield float(np.clip(score, 0, 1)), spans


def labelled_sample(docs: DataFrame, labels: DataFrame, per_class: int, most_chars: int) -> tuple[list[str], list[int]]:
    """Up to ``per_class`` texts each of toxic 1 and 0, chosen by a hash of doc_id.

    Of a text over ``most_chars`` there is a passage of that length, whose place depends on doc_id too.
    """
    chosen = None
    for value in (0, 1):
        part = labels.where(F.col("toxic") == value).select("doc_id", "toxic").orderBy(F.xxhash64("doc_id"), "doc_id")
        chosen = part.limit(per_class) if chosen is None else chosen.unionByName(part.limit(per_class))
    surplus = F.greatest(F.length("text") - most_chars, F.lit(0))
    passage = F.col("text").substr((F.pmod(F.xxhash64("doc_id"), surplus + 1) + 1).cast("int"), F.lit(most_chars))
    rows = (
        docs.where("text is not null")
        .select("doc_id", passage.alias("text"))
        .join(F.broadcast(chosen), "doc_id")  # 2 * per_class ids at most
        .orderBy("doc_id")
        .collect()
    )
    return [r["text"] for r in rows], [r["toxic"] for r in rows]


def score_toxicity(
    docs: DataFrame, labels: DataFrame, per_class: int = 2_000, most_chars: int = 10_000
) -> Column:
    """An expression for ``text`` that gives (score, spans), learned from ``labels`` (doc_id, toxic).

    The field is fitted to a sample of at most 2 * ``per_class`` labelled texts, with up to
    ``most_chars`` characters of each; rows with a null label are left out. ``spans`` are the start and end, in
    code points, of the words tagged toxic. A null or empty text scores 0, as does any
    text when the labels hold one class only.
    """
    model = train(*labelled_sample(docs, labels, per_class, most_chars))
    bound_batches(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def tag(texts: pa.Array) -> pa.Array:
        rows = [r for part in slices(texts) for r in tag_texts(part, shared.value)]
        span = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
        return pa.StructArray.from_arrays(
            [pa.array([r[0] for r in rows], pa.float64()), pa.array([r[1] for r in rows], span)], names=["score", "spans"]
        )

    span = StructType([StructField("start", IntegerType()), StructField("end", IntegerType())])
    kind = StructType([StructField("score", DoubleType()), StructField("spans", ArrayType(span))])
    return F.arrow_udf(tag, kind)(F.col("text"))
