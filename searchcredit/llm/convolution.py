"""A text classifier in numpy: embeddings, convolution, max pooling and one logistic unit.

A text is a run of blocks, each of one or more tokens. Filters of several widths slide over
the blocks, each filter's largest value over the whole text is kept, and their
weighted sum gives a probability. Learning follows only the windows that were
largest, so it costs little more than scoring.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Score at which a text is counted as label 1.
CUT = 0.3


@dataclass
class Blocks:
    """Texts as token ids: ``tokens[block, place, feature]``, and each text's first block (with the count last).

    A place may have several tokens, whose embeddings are added. Token 0 is empty.
    Each text ends with at least as many empty blocks as the widest filter spans.
    """

    tokens: np.ndarray
    first: np.ndarray


@dataclass
class TextConvolution:
    """``widths`` are counted in blocks of ``block`` places.

    ``spread`` is the size of the first embeddings. With a large vocabulary it should be near
    zero: max pooling would otherwise pick up tokens that were never learned.
    """

    vocabulary: int
    dimensions: int
    block: int
    widths: tuple[int, ...]
    filters: int
    spread: float = 0.3
    seed: int = 0
    weights: dict[str, np.ndarray] = field(default_factory=dict)
    shift: float = 0.0

    def __post_init__(self):
        rng = np.random.default_rng(self.seed)
        size = self.block * self.dimensions
        made = {"embedding": rng.normal(0, self.spread, (self.vocabulary, self.dimensions))}
        for width in self.widths:
            made[f"filter{width}"] = rng.normal(0, (2 / size / width) ** 0.5, (width, size, self.filters))
            made[f"bias{width}"] = np.zeros(self.filters)
        made["out"] = rng.normal(0, 0.1, len(self.widths) * self.filters)
        made["prior"] = np.zeros(1)
        made["embedding"][0] = 0
        self.weights = self.weights or {k: v.astype(np.float32) for k, v in made.items()}

    def _embed(self, texts: Blocks) -> np.ndarray:
        table = self.weights["embedding"]
        found = table[texts.tokens[..., 0]]
        for feature in range(1, texts.tokens.shape[2]):
            found += table[texts.tokens[..., feature]]
        return found.reshape(len(texts.tokens), -1)

    def _slide(self, x: np.ndarray, first: np.ndarray, width: int) -> np.ndarray:
        """The filters' values at each block; those whose window would leave the text are very low."""
        out = np.full((len(x), self.filters), -1e9, x.dtype)
        n = len(x) - width + 1
        if n > 0:
            kernel = self.weights[f"filter{width}"]
            out[:n] = x[:n] @ kernel[0]
            for k in range(1, width):
                out[:n] += x[k : k + n] @ kernel[k]
                out[first[1:] - k] = -1e9
        return out

    def logits(self, texts: Blocks) -> np.ndarray:
        if len(texts.first) < 2:
            return np.zeros(0, np.float32)
        x = self._embed(texts)
        pooled = [np.maximum(np.maximum.reduceat(self._slide(x, texts.first, w), texts.first[:-1]) + self.weights[f"bias{w}"], 0) for w in self.widths]
        return np.hstack(pooled) @ self.weights["out"] + self.weights["prior"][0] + self.shift

    def scores(self, texts: Blocks) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.logits(texts).astype(float), -30, 30)))

    def gradients(self, texts: Blocks, labels: np.ndarray) -> dict[str, np.ndarray]:
        """Of the mean log loss."""
        x, w = self._embed(texts), self.weights
        found = {k: np.zeros_like(v) for k, v in w.items()}
        at, pooled = [], []
        for width in self.widths:
            values = self._slide(x, texts.first, width)
            best = np.array([a + values[a:b].argmax(axis=0) for a, b in zip(texts.first[:-1], texts.first[1:], strict=True)])
            at.append(best)
            pooled.append(np.take_along_axis(values, best, axis=0) + w[f"bias{width}"])
        pooled = np.hstack(pooled)
        active = np.maximum(pooled, 0)
        error = (1 / (1 + np.exp(-np.clip(active @ w["out"] + w["prior"][0], -30, 30))) - labels) / len(labels)
        found["out"] = active.T @ error
        found["prior"][0] = error.sum()
        inner = error[:, None] * w["out"] * (pooled > 0)
        for k, width in enumerate(self.widths):
            part = inner[:, k * self.filters : (k + 1) * self.filters].astype(x.dtype)
            found[f"bias{width}"] = part.sum(axis=0)
            for j in range(width):
                rows = at[k] + j
                found[f"filter{width}"][j] = np.einsum("df,dfs->sf", part, x[rows])
                back = part[:, :, None] * w[f"filter{width}"][j].T
                back = back.reshape(*part.shape, self.block, self.dimensions)
                for feature in range(texts.tokens.shape[2]):
                    np.add.at(found["embedding"], texts.tokens[rows][..., feature], back)
        found["embedding"][0] = 0
        return found

    def learn(self, texts: list[Blocks], labels: np.ndarray, steps: int, batch: int = 32, rate: float = 0.01, leave_out: float = 0.0) -> None:
        """Adam over shuffled batches; ``texts`` holds one text each.

        A share ``leave_out`` of the blocks, new ones at every step, is read as empty, so
        that the filters can't rely on a few tokens that happen to mark the examples.
        """
        rng = np.random.default_rng(self.seed)
        mean = {k: np.zeros_like(v) for k, v in self.weights.items()}
        square = {k: np.zeros_like(v) for k, v in self.weights.items()}
        order = np.zeros(0, int)
        for step in range(1, steps + 1):
            if not len(order):
                order = rng.permutation(len(texts))
            chosen, order = order[:batch], order[batch:]
            now = rate * (1 - step / (steps + 1))
            read = join([texts[i] for i in chosen])
            if leave_out:
                read.tokens[rng.random(len(read.tokens)) < leave_out] = 0
            for k, g in self.gradients(read, labels[chosen]).items():
                mean[k] += 0.1 * (g - mean[k])
                square[k] += 0.01 * (g * g - square[k])
                self.weights[k] -= now * (mean[k] / (1 - 0.9**step)) / (np.sqrt(square[k] / (1 - 0.99**step)) + 1e-7)

    def put_cut(self, logits: np.ndarray, labels: np.ndarray, weights: np.ndarray) -> None:
        """Move all scores so that CUT separates the labels best."""
        self.shift += np.log(CUT / (1 - CUT)) - best_cut(logits, labels, weights)


def join(texts: list[Blocks]) -> Blocks:
    sizes = [len(t.tokens) for t in texts]
    return Blocks(np.concatenate([t.tokens for t in texts]), np.concatenate([[0], np.cumsum(sizes)]))


def best_cut(values: np.ndarray, labels: np.ndarray, weights: np.ndarray) -> float:
    """The value that separates the rarer label from the other with the highest F1, in the middle of the widest such gap.

    0 where there is only one label.
    """
    if len(np.unique(labels)) < 2:
        return 0.0
    order = np.argsort(values, kind="stable")
    values, labels, weights = values[order].astype(float), labels[order], weights[order]
    rare = int((weights * labels).sum() * 2 <= weights.sum())
    hit = weights * (labels == rare)
    below, below_hit = np.cumsum(weights)[:-1], np.cumsum(hit)[:-1]
    picked, right = (weights.sum() - below, hit.sum() - below_hit) if rare else (below, below_hit)
    f1 = 2 * right / (picked + hit.sum())
    gap = np.diff(values)
    best = np.flatnonzero((f1 >= f1.max() - 1e-9) & (gap > 0))
    if not len(best):
        return float(np.median(values))
    at = best[gap[best].argmax()]
    return float(values[at] + values[at + 1]) / 2


def held_out(doc_id: Column, folds: int, fold: int) -> Column:
    """Whether a document belongs to the fold whose labels are never learned from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % folds == fold, F.lit(False))


def labelled_sample(docs: DataFrame, labels: DataFrame, target: str, folds: int, fold: int, limit: int):
    """Up to ``limit`` documents with a 0/1 label outside the held-out fold, half of each label where there are enough.

    A pandas frame of ``text``, ``lang``, ``label`` and ``weight``, by which each
    label counts as often as among all labels. The rows with the smallest hashes of
    doc_id are taken, so the choice doesn't depend on the order of the table.
    """
    usable = labels.where(~held_out(F.col("doc_id"), folds, fold) & F.col(target).isin(0, 1)).select(F.col("doc_id").alias("labelled"), F.col(target).cast("int").alias("label"))
    shares = {r["label"]: r["count"] for r in usable.groupBy("label").count().collect()}
    picked = None
    for label in (0, 1):
        part = usable.where(F.col("label") == label).orderBy(F.xxhash64("labelled"), "labelled").limit(limit // 2)
        picked = part if picked is None else picked.union(part)
    rows = docs.join(F.broadcast(picked), docs["doc_id"] == picked["labelled"]).select("labelled", docs["text"].cast("string").alias("text"), docs["lang"], "label")
    rows = rows.toPandas().sort_values(["labelled", "text"], ignore_index=True)
    taken = rows["label"].value_counts()
    rows["weight"] = rows["label"].map({k: n / max(taken.get(k, 0), 1) for k, n in shares.items()}).astype(float)
    return rows


def fit(model: TextConvolution, rows, blocks: Callable[[pa.Array], Blocks], steps: int, leave_out: tuple[float, ...] = (0.0,)) -> np.ndarray:
    """Train on four fifths of the sample, then set the cut on all of it with the rest counted more. Returns the logits.

    Of several shares to leave out, the one with the least log loss on the rest is kept.
    """
    texts = [blocks(pa.array([t], pa.string())) for t in rows["text"]]
    labels = rows["label"].to_numpy(np.float32)
    fresh = np.arange(len(texts)) % 5 == 4
    known = [t for t, f in zip(texts, fresh, strict=True) if not f]
    start, tries = model.weights, []
    for share in leave_out:
        model.weights = {k: v.copy() for k, v in start.items()}
        model.learn(known, labels[~fresh], steps, leave_out=share)
        logits = np.array([model.logits(t)[0] for t in texts])
        loss = np.logaddexp(0, np.where(labels == 1, -logits, logits)) * rows["weight"].to_numpy()
        tries.append((loss[fresh].sum(), logits, model.weights))
    _, logits, model.weights = min(tries, key=lambda t: t[0])
    weights = rows["weight"].to_numpy() * np.where(fresh, 4.0, 1.0)
    before = model.shift
    model.put_cut(logits, labels.astype(int), weights)
    return logits + model.shift - before
