"""Language identification with a bidirectional gated recurrent network over bytes.

The network reads the UTF-8 bytes of each word in both directions, labels
every position with language probabilities, and a document's probabilities
are the mean over all its positions. State starts afresh at each word, so equal
words have equal labels and each distinct word of a batch is read once. Longer
runs, as in languages written without spaces, are read in pieces of about
:data:`REACH` bytes that never split a character; training reads the same pieces.

The network is trained in NumPy by backpropagation through time on a bounded
sample of labelled rows. Defined results: a null text, or one without a
letter, is ``und`` with score 0; a corpus without labelled rows gives ``und``
everywhere; rows with a null language are not learned from.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from povista.functions.draws import uniform
from povista.llm.tables import pass_in_small_batches
from povista.llm.words import span_hashes, text_slices, word_spans

UNKNOWN = "und"
REACH = 64
#: Text labelled at a time, each distinct word of it once; a longer text is labelled alone.
POOLED_BYTES = 4 << 20
#: Bytes that the network reads at once.
_POSITIONS = 1 << 15


@dataclass
class ByteTagger:
    """Weights of the network; ``languages`` are its labels."""

    languages: list[str]
    hidden: int = 8
    seed: int = 7
    weights: dict[str, np.ndarray] = field(default_factory=dict)

    def __post_init__(self):
        if self.weights:
            return
        rng, h, k = np.random.default_rng(self.seed), self.hidden, len(self.languages)
        for way in "fb":
            self.weights[f"in_{way}"] = rng.normal(0, 0.3, (256, 3 * h)).astype(np.float32)
            self.weights[f"state_{way}"] = rng.normal(0, h ** -0.5, (h, 3 * h)).astype(np.float32)
            self.weights[f"bias_{way}"] = np.zeros(h, np.float32)
        self.weights["out"] = rng.normal(0, 0.1, (2 * h, k)).astype(np.float32)
        self.weights["out_bias"] = np.zeros(k, np.float32)

    def _read(self, data: np.ndarray, way: str, keep: list | None = None) -> np.ndarray:
        """Hidden states (rows, positions, units) after each byte in one direction."""
        h, w = self.hidden, self.weights
        n, steps = data.shape
        state = np.zeros((n, h), np.float32)
        out = np.empty((n, steps, h), np.float32)
        for t in range(steps) if way == "f" else range(steps - 1, -1, -1):
            given = w[f"in_{way}"][data[:, t]]
            own = state @ w[f"state_{way}"]
            gates = np.tanh((given[:, :2 * h] + own[:, :2 * h]) * np.float32(0.5)) * np.float32(0.5) + np.float32(0.5)
            hold, reset = gates[:, :h], gates[:, h:]
            inner = own[:, 2 * h:] + w[f"bias_{way}"]
            new = np.tanh(given[:, 2 * h:] + reset * inner)
            if keep is not None:
                keep.append((t, state, hold, reset, inner, new))
            state = new + hold * (state - new)
            out[:, t] = state
        return out

    def positions(self, data: np.ndarray) -> np.ndarray:
        """Language probabilities of every position of equally long byte rows."""
        return self._label(self._read(data, "f"), self._read(data, "b"))

    def _label(self, ahead: np.ndarray, back: np.ndarray) -> np.ndarray:
        h = self.hidden
        scores = ahead @ self.weights["out"][:h] + back @ self.weights["out"][h:] + self.weights["out_bias"]
        np.exp(np.clip(scores, -40, 40, out=scores), out=scores)
        scores /= scores @ np.ones((scores.shape[-1], 1), np.float32)
        return scores

    def gradients(self, data: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of the mean cross-entropy over all positions, by backpropagation through time."""
        h, w, (n, steps) = self.hidden, self.weights, data.shape
        kept = {"f": [], "b": []}
        states = {way: self._read(data, way, kept[way]) for way in "fb"}
        error = self._label(states["f"], states["b"])
        error[np.arange(n), :, labels] -= 1
        error /= n * steps
        flat = error.reshape(n * steps, -1)
        out = {"out": np.concatenate([states[way].reshape(n * steps, h).T @ flat for way in "fb"]), "out_bias": flat.sum(0)}
        for way, part in (("f", w["out"][:h]), ("b", w["out"][h:])):
            given, own, bias = np.zeros_like(w[f"in_{way}"]), np.zeros_like(w[f"state_{way}"]), np.zeros(h, np.float32)
            later = np.zeros((n, h), np.float32)
            for t, before, hold, reset, inner, new in reversed(kept[way]):
                grad = error[:, t] @ part.T + later
                d_new = grad * (1 - hold) * (1 - new * new)
                d_hold = grad * (before - new) * hold * (1 - hold)
                d_reset = d_new * inner * reset * (1 - reset)
                d_inner = d_new * reset
                d_own = np.concatenate([d_hold, d_reset, d_inner], 1)
                np.add.at(given, data[:, t], np.concatenate([d_hold, d_reset, d_new], 1))
                own += before.T @ d_own
                bias += d_inner.sum(0)
                later = grad * hold + d_own @ w[f"state_{way}"].T
            out |= {f"in_{way}": given, f"state_{way}": own, f"bias_{way}": bias}
        return out


def train(words: list[tuple[bytes, str]], hidden: int = 8, epochs: int = 4, batch: int = 512,
          rate: float = 0.01, seed: int = 7) -> ByteTagger:
    """Fit a tagger to (word, language) pairs with Adam; batches hold words of one length."""
    model = ByteTagger(sorted({lang for _, lang in words}), hidden, seed)
    index = {lang: k for k, lang in enumerate(model.languages)}
    sets = {}
    for word, lang in words:
        sets.setdefault(len(word), []).append((word, index[lang]))
    sets = {n: (np.frombuffer(b"".join(x for x, _ in pairs), np.uint8).reshape(-1, n), np.array([k for _, k in pairs]))
            for n, pairs in sorted(sets.items())}
    rng = np.random.default_rng(seed)
    mean = {k: np.zeros_like(v) for k, v in model.weights.items()}
    square = {k: np.zeros_like(v) for k, v in model.weights.items()}
    step = 0
    for epoch in range(epochs):
        batches = []
        for n, (_, labels) in sets.items():
            order = rng.permutation(len(labels))
            batches += [(n, order[i:i + batch]) for i in range(0, len(order), batch)]
        for k in rng.permutation(len(batches)):
            n, rows = batches[k]
            step += 1
            speed = rate * 0.5 ** epoch * (1 - 0.999 ** step) ** 0.5 / (1 - 0.9 ** step)
            for name, grad in model.gradients(sets[n][0][rows], sets[n][1][rows]).items():
                mean[name] += 0.1 * (grad - mean[name])
                square[name] += 0.001 * (grad * grad - square[name])
                model.weights[name] -= (speed * mean[name] / (np.sqrt(square[name]) + 1e-8)).astype(np.float32)
    return model


def _pieces(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Spans of about :data:`REACH` bytes that cover all words, and each row's first one."""
    starts, ends, _ = word_spans(data, offsets)
    counts = (ends - starts + REACH - 1) // REACH
    skip = np.arange(int(counts.sum())) - np.repeat(np.cumsum(counts) - counts, counts)
    first = np.repeat(starts, counts) + skip * REACH
    for _ in range(3):
        # A character's later bytes are 10xxxxxx: step back to its first.
        first -= (skip > 0) & (data[first] & 0xC0 == 0x80)
    last = np.append(skip[1:] == 0, True)[:len(skip)]
    return first, np.where(last, np.repeat(ends, counts), np.append(first[1:], 0)[:len(first)]), np.searchsorted(first, offsets)


def training_words(docs: DataFrame, text: str, label: str, key: str, rows_per_language: int = 600,
                   words_per_row: int = 40) -> list[tuple[bytes, str]]:
    """A repeatable sample of (word, language) pairs from labelled rows.

    About ``rows_per_language`` rows of each language are drawn by a hash of
    ``key`` and at most ``words_per_row`` words (or pieces of long ones), spread
    over the whole text, from each, so what reaches the driver is bounded at
    any corpus size.
    """
    known = docs.select(F.col(key).alias("key"), F.col(text).alias("text"), F.col(label).alias("label")).where(
        "text IS NOT NULL AND label IS NOT NULL")
    share = known.groupBy("label").agg((F.lit(float(rows_per_language)) / F.count("*")).alias("share"))
    drawn = known.join(F.broadcast(share), "label").where(uniform("key", F.lit(11)) < F.col("share")).select("text", "label")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            words, labels = [], []
            every_label = b.column("label").to_pylist()
            for first, _, data, offsets in text_slices(b.column("text")):
                starts, ends, rows = _pieces(data, offsets)
                for row, (lo, hi) in enumerate(zip(rows[:-1], rows[1:])):
                    for k in range(lo, hi, max(1, -(-(hi - lo) // words_per_row))):
                        words.append(data[starts[k]:ends[k]].tobytes())
                        labels.append(every_label[first + row])
            yield pa.RecordBatch.from_arrays([pa.array(words, pa.binary()), pa.array(labels, pa.string())], ["word", "label"])

    return sorted((bytes(r.word), r.label) for r in drawn.mapInArrow(cut, "word binary, label string").collect())


def _pool(model: ByteTagger, column: pa.Array) -> np.ndarray:
    """Mean position probabilities of each text; a row without words has zeros."""
    out = np.zeros((len(column), len(model.languages)))
    parts, hashes = [], []
    for first, end, data, offsets in text_slices(column):
        starts, ends, rows = _pieces(data, offsets)
        parts.append((first, end, data, starts, ends, rows))
        hashes.append(span_hashes(data, starts, ends, fold_case=False))
    if not parts:
        return out
    _, where, which = np.unique(np.concatenate(hashes), return_index=True, return_inverse=True)
    sums = np.zeros((len(where), len(model.languages)), np.float32)
    lengths = np.zeros(len(where), np.int64)
    done = 0
    for _, _, data, starts, ends, _ in parts:
        mine = np.flatnonzero((where >= done) & (where < done + len(starts)))
        at = where[mine] - done
        size = ends[at] - starts[at]
        lengths[mine] = size
        for n in np.unique(size):
            rows = np.flatnonzero(size == n)
            step = max(1, _POSITIONS // int(n))
            for k in range(0, len(rows), step):
                some = rows[k:k + step]
                sums[mine[some]] = model.positions(data[starts[at[some]][:, None] + np.arange(n)]).sum(1)
        done += len(starts)
    done = 0
    for first, end, _, starts, _, rows in parts:
        own = which[done:done + len(starts)]
        total = np.concatenate([np.zeros((1, sums.shape[1])), np.cumsum(sums[own], 0, dtype=np.float64)])
        size = np.concatenate([[0], np.cumsum(lengths[own])])
        out[first:end] = (total[rows[1:]] - total[rows[:-1]]) / np.maximum(1, size[rows[1:]] - size[rows[:-1]])[:, None]
        done += len(starts)
    return out


def predict(docs: DataFrame, model: ByteTagger | None, text: str = "text", language: str = "lang_pred",
            score: str = "score", keep: list[str] | None = None) -> DataFrame:
    """``docs`` with the predicted language of each whole text and its mean probability.

    Only the columns ``keep`` are returned beside them, if given. Columns of
    ``docs`` named like the two new ones are replaced.
    """
    rest = docs.select([text, *[c for c in (docs.columns if keep is None else keep) if c not in (text, language, score)]])
    kept = [c for c in (docs.columns if keep is None else keep) if c not in (language, score)]
    if model is None or not model.languages:
        return rest.select(*kept, F.lit(UNKNOWN).alias(language), F.lit(0.0).alias(score))
    readable = F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False))
    schema = docs.select(kept).schema.add(language, "string").add(score, "double")

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = np.array(model.languages, object)
        for b in batches:
            column, pooled = b.column(text), np.zeros((len(b), len(names)))
            for first, end, *_ in text_slices(column, POOLED_BYTES):
                pooled[first:end] = _pool(model, column.slice(first, end - first))
            pa.default_memory_pool().release_unused()
            known = b.columns[-1].to_numpy(zero_copy_only=False)
            found = np.where(known, names[pooled.argmax(1)], UNKNOWN)
            best = np.where(known, np.clip(pooled.max(1), 0, 1), 0.0)
            yield pa.RecordBatch.from_arrays([*(b.column(c) for c in kept), pa.array(found, pa.string()), pa.array(best)], schema.names)

    return rest.select("*", readable.alias("readable" + "_" * max(map(len, docs.columns)))).mapInArrow(label, schema)


def held_out(key: Column, folds: int) -> Column:
    """Whether a row belongs to the fold kept from training, by a checksum of its key."""
    return F.coalesce(F.crc32(key.cast("string")) % folds == 0, F.lit(False))


def identify(docs: DataFrame, folds: int = 5, text: str = "text", label: str = "lang", key: str = "doc_id",
             keep: list[str] | None = None) -> DataFrame:
    """Learn from the labelled rows outside one fold of ``folds`` and label every row."""
    pass_in_small_batches(docs.sparkSession)
    words = training_words(docs.where(~held_out(F.col(key), folds) & F.col(key).isNotNull()), text, label, key)
    return predict(docs, train(words) if words else None, text, keep=keep)
