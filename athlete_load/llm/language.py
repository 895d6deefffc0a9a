"""Language identification with a bidirectional gated recurrent network over bytes.

The network reads windows of a text from both ends, gives every byte position a
probability for each language, and the document gets their mean. It is trained
here, by backpropagation through time on a bounded sample of labelled windows.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from athlete_load.llm.arrays import slices, text_bytes

UNKNOWN = "und"
HIDDEN = 8
WINDOW = 64
SAMPLE_ROWS = 300     # labelled rows used for each language, at most
SAMPLE_WINDOWS = 4    # windows of each of them


_ONE_HOT = np.eye(256, dtype=np.float32)


def _steps(codes: np.ndarray, table: np.ndarray, inner: np.ndarray, keep: list | None = None) -> np.ndarray:
    """States of one direction at each position: codes (T, N) to (T, H, N).

    The update gate z and reset gate r are sigmoids, written as tanh(x / 2) / 2 + 1/2.
    ``keep`` gets what backpropagation needs of each step.
    """
    h = np.zeros((HIDDEN, codes.shape[1]), np.float32)
    states = np.empty((len(codes), *h.shape), np.float32)
    x = np.empty((len(table), codes.shape[1]), np.float32)
    for t, code in enumerate(codes.astype(np.intp)):
        table.take(code, axis=1, out=x, mode="clip")
        own = inner @ h
        gates = x[:2 * HIDDEN] + own[:2 * HIDDEN]
        gates *= 0.5
        np.tanh(gates, gates)
        gates *= 0.5
        gates += 0.5
        z, r = gates[:HIDDEN], gates[HIDDEN:]
        new = r * own[2 * HIDDEN:]
        new += x[2 * HIDDEN:]
        np.tanh(new, new)
        if keep is not None:
            keep.append((code, h, own[2 * HIDDEN:], z, r, new))
        h = new + z * (h - new)
        states[t] = h
    return states


def _back(grads: np.ndarray, kept: list, inner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Gradients of the input table and inner weights from those of the states."""
    d_table, d_inner = np.zeros((3 * HIDDEN, 256), np.float32), np.zeros_like(inner)
    d_h = np.zeros_like(grads[0])
    for grad, (code, h, own, z, r, new) in zip(grads[::-1], kept[::-1]):
        d_h = d_h + grad
        d_new = d_h * (1 - z) * (1 - new * new)
        d_z = d_h * (h - new) * z * (1 - z)
        d_r = d_new * own * r * (1 - r)
        d_x = np.concatenate([d_z, d_r, d_new])
        d_own = np.concatenate([d_z, d_r, d_new * r])
        d_table += d_x @ _ONE_HOT[code]
        d_inner += d_own @ h.T
        d_h = d_h * z + inner.T @ d_own
    return d_table, d_inner


@dataclass
class LanguageModel:
    """Weights of the network and the languages it tells apart."""

    languages: list[str]
    weights: list[np.ndarray]  # per direction: table (3H, 256), inner (3H, H), out (L, H); then the bias (L, 1)

    def positions(self, codes: np.ndarray) -> np.ndarray:
        """Language probabilities of every position: codes (T, N) to (T, L, N)."""
        t1, u1, v1, t2, u2, v2, bias = self.weights
        scores = v1 @ _steps(codes, t1, u1)
        scores += (v2 @ _steps(codes[::-1], t2, u2))[::-1]
        scores += bias
        scores -= scores.max(axis=1, keepdims=True)
        np.exp(scores, scores)
        scores /= scores.sum(axis=1, keepdims=True)
        return scores

    def documents(self, data: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Mean probabilities over all bytes of each row of a text array, (rows, L)."""
        size = np.diff(at)
        n = -(-size // WINDOW)
        row = np.repeat(np.arange(len(size)), n)
        start = at[row] + (np.arange(len(row)) - np.repeat(np.cumsum(n) - n, n)) * WINDOW
        total = np.zeros((len(size), len(self.languages)))
        for low in range(0, len(row), 2048):
            rows, place = row[low:low + 2048], start[low:low + 2048] + np.arange(WINDOW)[:, None]
            inside = place < at[rows + 1]
            codes = np.where(inside, data[np.minimum(place, len(data) - 1)], 0)
            found = np.einsum("tln,tn->nl", self.positions(codes), inside.astype(np.float32))
            first = np.flatnonzero(np.r_[True, rows[1:] != rows[:-1]])
            total[rows[first]] += np.add.reduceat(found, first, axis=0)
        return total / np.maximum(size, 1)[:, None]


def train(windows: list[bytes], labels: list[str], rounds: int = 6, batch: int = 64, rate: float = 0.01,
          seed: int = 5) -> LanguageModel:
    """Fit the network to labelled windows with Adam; the same windows give the same model."""
    rng = np.random.default_rng(seed)
    languages = sorted(set(labels))
    target = np.array([languages.index(x) for x in labels])
    codes = np.zeros((WINDOW, len(windows)), np.uint8)
    for i, w in enumerate(windows):
        codes[:len(w[:WINDOW]), i] = np.frombuffer(w[:WINDOW], np.uint8)
    inside = np.arange(WINDOW)[:, None] < np.array([len(w) for w in windows])
    shapes = [(3 * HIDDEN, 256), (3 * HIDDEN, HIDDEN), (len(languages), HIDDEN)] * 2 + [(len(languages), 1)]
    weights = [rng.normal(0, 0.3, s).astype(np.float32) for s in shapes]
    mean, square, step = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights], 0
    model = LanguageModel(languages, weights)
    total_steps = rounds * -(-len(windows) // batch)
    for _ in range(rounds):
        for pick in np.array_split(rng.permutation(len(windows)), -(-len(windows) // batch)):
            t1, u1, v1, t2, u2, v2, bias = weights
            kept1, kept2, x = [], [], codes[:, pick]
            s1, s2 = _steps(x, t1, u1, kept1), _steps(x[::-1], t2, u2, kept2)[::-1]
            scores = v1 @ s1 + v2 @ s2 + bias
            scores = np.exp(scores - scores.max(axis=1, keepdims=True))
            grad = scores / scores.sum(axis=1, keepdims=True)
            grad[:, target[pick], np.arange(len(pick))] -= 1
            grad *= inside[:, None, pick] / np.float32(max(1, inside[:, pick].sum()))
            d1, d2 = _back(v1.T @ grad, kept1, u1), _back((v2.T @ grad)[::-1], kept2, u2)
            grads = [*d1, np.einsum("tln,thn->lh", grad, s1), *d2, np.einsum("tln,thn->lh", grad, s2),
                     grad.sum(axis=(0, 2))[:, None]]
            step += 1
            pace = rate * (1 - step / (total_steps + 1))
            for w, g, m, s in zip(weights, grads, mean, square):
                m += 0.1 * (g - m)
                s += 0.01 * (g * g - s)
                w -= pace * (m / (1 - 0.9**step)) / (np.sqrt(s / (1 - 0.99**step)) + 1e-8)
    return model


def fit_languages(labelled: DataFrame, doc_id: str = "doc_id", text: str = "text",
                  lang: str = "lang") -> LanguageModel | None:
    """Train on windows of at most ``SAMPLE_ROWS`` rows of each language; None without labelled text.

    The rows and the places of their windows are picked by a hash of the id. Only
    those windows come to the driver.
    """
    rows = labelled.where(F.col(lang).isNotNull() & F.col(text).rlike(r"\p{L}")).select(
        F.col(lang).alias("lang"), F.xxhash64(doc_id, F.lit(3)).alias("h"), F.col(text).alias("body"))
    counts = {r["lang"]: r["n"] for r in rows.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    if not counts:
        return None
    # Twice the share that is needed, so that chance leaves enough; the surplus is cut below.
    share = F.create_map(*[F.lit(x) for k, n in counts.items() for x in (k, min(1.0, 2 * SAMPLE_ROWS / n))])
    wanted = rows.where(F.pmod("h", F.lit(1_000_003)) < share[F.col("lang")] * 1_000_003)
    pieces = F.transform(F.sequence(F.lit(1), F.lit(SAMPLE_WINDOWS)), lambda i: F.substring(
        F.col("body"), (F.pmod(F.xxhash64("h", i), F.greatest(F.length("body") - WINDOW, F.lit(1))) + 1).cast("int"),
        F.lit(WINDOW)))
    taken: dict[str, int] = {}
    windows, labels = [], []
    for r in sorted(wanted.select("lang", "h", pieces.alias("pieces")).collect()):
        if taken.setdefault(r["lang"], 0) < SAMPLE_ROWS:
            taken[r["lang"]] += 1
            windows += [p.encode()[:WINDOW] for p in r["pieces"]]
            labels += [r["lang"]] * len(r["pieces"])
    return train(windows, labels)


def identify(docs: DataFrame, model: LanguageModel | None, text: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score`` (0 to 1), read from all bytes of each text.

    Null texts and texts without a letter are ``und`` with score 0, and so is every
    text where there was nothing to learn from. Equal texts get equal results.
    Input columns named like the new ones are replaced.
    """
    names = [c for c in docs.columns if c not in ("lang_pred", "score")]
    schema = docs.select(*names, F.lit("").alias("lang_pred"), F.lit(0.0).alias("score")).schema
    if model is None:
        return docs.select(*names, F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"))
    place, languages = names.index(text), np.array(model.languages, object)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, at = text_bytes(batch.column(place))
            found = [model.documents(data, at[low:high + 1]) for low, high in slices(at, 1 << 20)]
            share = np.concatenate([np.zeros((0, len(languages))), *found])
            best = share.argmax(axis=1) if len(share) else np.zeros(0, int)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(languages[best], pa.string()),
                 pa.array(np.clip(share[np.arange(len(best)), best], 0, 1))], [*names, "lang_pred", "score"])

    has_letter = F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False))
    return docs.select(*names).mapInArrow(run, schema).withColumn(
        "score", F.when(has_letter, F.col("score")).otherwise(0.0)).withColumn(
        "lang_pred", F.when(has_letter, F.col("lang_pred")).otherwise(UNKNOWN))


def held_out(doc_id: str = "doc_id") -> Column:
    """A fifth of all documents, by a checksum of the id, that is never learned from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0, F.lit(True))
