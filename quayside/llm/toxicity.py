"""Toxicity scores from a small convolutional text classifier, trained on every labelled text.

Words have hashed embeddings; filters of several widths slide over them and the
strongest response of each filter in the whole text feeds a logistic output.  The
output is rescaled per detected language so that 0.5 is the threshold that suits it.

Training is distributed: each task improves a copy of the model on its own texts, and the
copies are averaged after every pass.  Only the model and counts reach the driver.
"""

from __future__ import annotations

from collections.abc import Iterator
from copy import deepcopy
from dataclasses import dataclass, field
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.llm.batches import first_per_group, over_texts
from quayside.llm.language import UNDETERMINED, _parser
from quayside.llm.words import PUNCTUATION, words
from quayside.sources.storage import checkpoint_root

_WIDTHS = (1, 2, 3)
#: Thresholds are whole multiples of one over this number.
_STEPS = 1000


def _buckets(texts: list[str], number: int) -> tuple[np.ndarray, np.ndarray]:
    """The bucket of each word's hash, and the words per text."""
    hashes, _, counts = words(texts, PUNCTUATION)
    return (hashes % np.uint64(number)).astype(np.int32), counts


@dataclass
class ToxicityModel:
    """Embedding row of each word bucket, embeddings, filters and output weights, and a threshold per language."""

    slots: np.ndarray
    embedding: np.ndarray
    filters: list[np.ndarray]
    biases: list[np.ndarray]
    output: np.ndarray
    thresholds: dict[str, float] = field(default_factory=dict)

    def pooled(self, rows: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, list[np.ndarray], np.ndarray]:
        """Strongest response of every filter per text, where it occurs, and the padded rows.

        Two empty places follow each text, so that wide filters fit short texts.
        """
        pad = max(_WIDTHS) - 1
        ends = np.cumsum(counts + pad)
        padded = np.zeros(int(ends[-1]) + pad, np.int64)
        starts = ends - counts - pad
        padded[np.arange(len(rows)) + np.repeat(starts - (np.cumsum(counts) - counts), counts)] = rows
        vectors = self.embedding[padded]
        out, where = [], []
        n, number = int(ends[-1]), np.repeat(np.arange(len(counts)), counts + pad)
        for width, weights, bias in zip(_WIDTHS, self.filters, self.biases, strict=True):
            response = sum(vectors[j : n + j] @ weights[j] for j in range(width)) + bias
            top = np.maximum.reduceat(response, starts, axis=0)
            out.append(np.maximum(top, 0))
            place = np.zeros(top.shape, np.int64)
            if self.training:
                for f in range(top.shape[1]):
                    hit = np.flatnonzero(response[:, f] == top[number, f])[::-1]
                    place[number[hit], f] = hit
            where.append(place)
        return np.hstack(out), where, padded

    training = False

    def probability(self, buckets: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Probability of label 1 per text; buckets rarely seen in training share row 0."""
        x, _, _ = self.pooled(self.slots[buckets], counts)
        return 1 / (1 + np.exp(-np.clip(x @ self.output[:-1] + self.output[-1], -30, 30)))


def labelled_rows(
    docs: DataFrame, labels: DataFrame, label_col: str, per_label: int = 1500, id_col: str = "doc_id", longest: int = 200_000
) -> DataFrame:
    """A bounded sample of whole labelled texts: the ``per_label`` rows of each label with the smallest id hashes.

    The chosen ids are at most ``per_label`` per label, so they are sent to every task.  Texts of
    more than ``longest`` characters are left out, as models are fitted on the driver.
    """
    chosen = labels.select(id_col, label_col, F.xxhash64(id_col).alias("place")).filter(f"{label_col} in (0, 1)")
    chosen = first_per_group(chosen, label_col, ["place", id_col], per_label).select(id_col, label_col)
    return docs.select(id_col, "text").filter(F.coalesce(F.length("text"), F.lit(0)) <= longest).join(F.broadcast(chosen), id_col)


def fit_toxicity(
    docs: DataFrame, languages: tuple[tuple[str, str], ...], labels: DataFrame | None = None, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic",
    buckets: int = 1 << 18, size: int = 8, filters: int = 4, passes: int = 3, seed: int = 11,
) -> ToxicityModel:
    """Train on every text labelled 0 or 1: four fifths set the weights, the rest the thresholds.

    The labels are a column of ``docs``, or of ``labels``, which is joined by id once the
    texts are numbers, as texts would take more room on the way.

    Embeddings start from each word's log odds between the labels, counted over all texts
    that set weights.  Rows without both labels give a model that scores every text alike.
    """

    def start():
        parser = _parser(languages)

        def work(ids: pa.Array, texts: list[str]) -> list[pa.Array]:
            found, counts = _buckets(texts, buckets)
            ends = np.concatenate([[0], np.cumsum(counts)]).astype(np.int32)
            # Copies of a text are all on one side, so that thresholds are set on texts not yet seen.
            back = [crc32(t.encode("utf-8", "surrogatepass")) % 5 == 0 for t in texts]
            found_langs = iter(parser.predict([t for t, kept in zip(texts, back, strict=True) if kept])[0] if any(back) else [])
            langs = pa.array([next(found_langs) if kept else None for kept in back], pa.string())
            return [ids, pa.ListArray.from_arrays(ends, found), langs]

        return work

    checkpoint_root(docs.sparkSession)
    own = docs if labels is not None else docs.filter(F.col(label_col).isin(0, 1)).withColumn(label_col, F.col(label_col).cast("int"))
    rows = over_texts(own, id_col, text_col, "id long, words array<int>, lang string", start, [] if labels is not None else [label_col])
    if labels is not None:
        known = labels.filter(F.col(label_col).isin(0, 1)).select(F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("int"))
        # Merged, as the rows are dealt by id for training anyway.
        rows = rows.join(known.hint("merge"), "id")
    # Dealt by id, so that each task meets both labels however the input is sorted.
    rows = rows.withColumnRenamed(label_col, "label").repartition("id").checkpoint()
    learned = rows.filter("lang is null").select("words", "label")
    total = learned.agg(F.count("*"), F.coalesce(F.sum("label"), F.lit(0))).first()
    seen = learned.select("label", F.explode(F.array_distinct("words")).alias("word")).groupBy("word").agg(F.count("*").alias("n"), F.sum("label").alias("toxic"))
    seen = seen.filter("n >= 4").toPandas().sort_values("word")
    prior = min(max(total[1] / total[0] if total[0] else 0.5, 0.01), 0.99)
    n, toxic = seen["n"].to_numpy(np.float64), seen["toxic"].to_numpy(np.float64)
    rng = np.random.default_rng(seed)
    slots, embedding = np.zeros(buckets, np.int32), rng.normal(0, 0.05, (len(seen) + 1, size))
    slots[seen["word"].to_numpy(np.int64)] = np.arange(1, len(seen) + 1)
    embedding[0] = 0
    embedding[1:, 0] = np.log((toxic + 4 * prior) / (n - toxic + 4 * (1 - prior)) * (1 - prior) / prior)
    weights = [rng.normal(0, 0.1, (w, size, filters)) for w in _WIDTHS]
    for w in weights:
        w[0, 0, :2] = 1.0
    model = ToxicityModel(slots, embedding, weights, [np.full(filters, -0.5) for _ in _WIDTHS], np.append(np.full(filters * len(_WIDTHS), 0.3), -1.0))
    if 0 < total[1] < total[0]:
        for number in range(passes):
            _train(model, learned, seed + number)
        model.thresholds = _thresholds(model, rows.filter("lang is not null").select("words", "label", "lang"))
    else:
        model.output[:] = 0
    return model


def _word_lists(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    lists = batch.column("words")
    return lists.flatten().to_numpy(), lists.value_lengths().to_numpy().astype(np.int64)


def _train(model: ToxicityModel, learned: DataFrame, seed: int) -> None:
    """One pass over all texts: every task trains a copy of the model, and the copies' values are averaged.

    Values travel in rows as wide as an embedding: first the embeddings that the task
    changed, by their place, then all filters, biases and output weights.
    """
    size, known = model.embedding.shape[1], len(model.embedding)
    shared = learned.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, texts = deepcopy(shared.value), 0
        steps = _Steps(own, np.random.default_rng(seed))
        for batch in batches:
            if batch.num_rows:
                steps.learn(*_word_lists(batch), batch.column("label").to_numpy().astype(np.float64))
                texts += batch.num_rows
        if texts:
            changed = np.flatnonzero(steps.squares.any(axis=1))
            small = np.concatenate([p.ravel() for p in steps.parts])
            small = np.pad(small, (0, -len(small) % size)).reshape(-1, size)
            values = np.vstack([own.embedding[changed], small])
            place = np.concatenate([changed, known + np.arange(len(small))])
            yield pa.RecordBatch.from_arrays([pa.array(place), pa.array(np.full(len(place), texts)), *map(pa.array, values.T.copy())], names=names)

    columns = [f"v{i}" for i in range(size)]
    names = ["place", "texts", *columns]
    copies = learned.mapInArrow(run, ", ".join(["place long", "texts long", *(f"{c} double" for c in columns)]))
    mean = copies.groupBy("place").agg(*[(F.sum(F.col(c) * F.col("texts")) / F.sum("texts")).alias(c) for c in columns]).toPandas().sort_values("place")
    place, values = mean["place"].to_numpy(), mean[columns].to_numpy()
    model.embedding[place[place < known]] = values[place < known]
    small, at = values[place >= known].ravel(), 0
    for p in (*model.filters, *model.biases, model.output):
        p[...] = small[at : at + p.size].reshape(p.shape)
        at += p.size


class _Steps:
    """Gradient steps on the logistic loss; the gradient of a pooled filter goes to the place of its strongest response.

    Adam moves the filters and weights; embeddings, of which a step meets few, move by Adagrad.
    """

    def __init__(self, model: ToxicityModel, rng: np.random.Generator):
        self.model, self.rng, self.step = model, rng, 0
        self.parts = [*model.filters, *model.biases, model.output]
        self.first, self.second = [np.zeros_like(p) for p in self.parts], [np.zeros_like(p) for p in self.parts]
        self.squares = np.zeros_like(model.embedding)
        model.training = True

    def learn(self, buckets: np.ndarray, counts: np.ndarray, y: np.ndarray, rounds: int = 3) -> None:
        """Go over the texts ``rounds`` times in random order, about 64 at a time."""
        rows, starts = self.model.slots[buckets], np.cumsum(counts) - counts
        for _ in range(rounds):
            for batch in np.array_split(self.rng.permutation(len(y)), max(1, len(y) // 64)):
                took = counts[batch]
                inside = np.repeat(starts[batch] - (np.cumsum(took) - took), took) + np.arange(took.sum())
                self._move(rows[inside], took, y[batch])

    def _move(self, rows: np.ndarray, counts: np.ndarray, y: np.ndarray) -> None:
        model = self.model
        x, where, padded = model.pooled(rows, counts)
        error = (1 / (1 + np.exp(-np.clip(x @ model.output[:-1] + model.output[-1], -30, 30))) - y) / len(y)
        back = np.outer(error, model.output[:-1]) * (x > 0)
        k = model.output[:-1].size // len(_WIDTHS)
        filters, biases, places, pulls = [np.zeros_like(f) for f in model.filters], [], [], []
        for i, width in enumerate(_WIDTHS):
            g = back[:, i * k : (i + 1) * k]
            biases.append(g.sum(axis=0))
            for j in range(width):
                at = padded[where[i] + j]
                filters[i][j] = np.einsum("bf,bfd->df", g, model.embedding[at])
                places.append(at.ravel())
                pulls.append((g[:, :, None] * model.filters[i][j].T[None]).reshape(-1, model.embedding.shape[1]))
        met, which = np.unique(np.concatenate(places), return_inverse=True)
        pull = np.zeros((len(met), model.embedding.shape[1]))
        np.add.at(pull, which, np.concatenate(pulls))
        pull[met == 0] = 0
        self.squares[met] += pull**2
        model.embedding[met] -= 0.02 * pull / (np.sqrt(self.squares[met]) + 1e-8)
        self.step += 1
        for p, g, m, v in zip(self.parts, [*filters, *biases, np.append(x.T @ error, error.sum())], self.first, self.second, strict=True):
            m += 0.1 * (g - m)
            v += 0.01 * (g * g - v)
            p -= 0.01 * (m / (1 - 0.9**self.step)) / (np.sqrt(v / (1 - 0.99**self.step)) + 1e-8)


def _best_threshold(texts: np.ndarray, toxic: np.ndarray) -> float:
    """The cut with the most right answers, given the texts and toxic texts in each step of the output."""
    right = np.concatenate([[0], np.cumsum(texts - toxic)]) + toxic.sum() - np.concatenate([[0], np.cumsum(toxic)])
    best = np.flatnonzero(right == right.max())
    return float(np.clip(best[len(best) // 2] / _STEPS, 0.05, 0.95))


def _thresholds(model: ToxicityModel, kept_back: DataFrame) -> dict[str, float]:
    """A threshold per detected language with 40 kept-back texts or more; the overall one for the rest."""
    shared = kept_back.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                step = np.minimum(shared.value.probability(*_word_lists(batch)) * _STEPS, _STEPS - 1).astype(np.int32)
                yield pa.RecordBatch.from_arrays([batch.column("lang"), pa.array(step), batch.column("label")], names=["lang", "step", "label"])

    scored = kept_back.mapInArrow(run, "lang string, step int, label int")
    counted: dict[str, np.ndarray] = {"": np.zeros((2, _STEPS))}
    for r in scored.groupBy("lang", "step").agg(F.count("*").alias("texts"), F.sum("label").alias("toxic")).collect():
        for lang in ("", r.lang):
            counted.setdefault(lang, np.zeros((2, _STEPS)))[:, r.step] += r.texts, r.toxic
    return {lang: _best_threshold(*c) for lang, c in counted.items() if not lang or lang != UNDETERMINED and c[0].sum() >= 40}


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, languages: tuple[tuple[str, str], ...], id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Toxicity of every whole text: (id, score, predicted), ``predicted`` being 1 from a score of 0.5.

    Null and empty texts get the score of a text without known words.  The language
    that picks the threshold is detected from the text.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def start():
        model, parser = shared.value, _parser(languages)

        def work(ids: pa.Array, texts: list[str]) -> list[pa.Array]:
            p = model.probability(*_buckets(texts, len(model.slots)))
            overall = model.thresholds.get("", 0.5)
            cut = np.array([model.thresholds.get(lang, overall) for lang in parser.predict(texts)[0]])
            score = np.where(p < cut, 0.5 * p / cut, 0.5 + 0.5 * (p - cut) / (1 - cut))
            return [ids, pa.array(score), pa.array((score >= 0.5).astype(np.int32))]

        return work

    return over_texts(docs, id_col, text_col, "id long, score double, predicted int", start).withColumnRenamed("id", id_col)
