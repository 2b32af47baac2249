"""Document quality from the text and from the sites it comes from.

A logistic model on surface features gives each document's own evidence.  Its mean over
the other documents of the host and of the path is shrunk towards the level above, the
more so the fewer documents a site has (empirical Bayes: the spread between sites sets the
strength), and the path's posterior joins the document's evidence as prior odds.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.llm.batches import over_texts
from quayside.llm.words import words

_CLASSES = {"upper": range(65, 91), "digit": range(48, 58), "mark": [ord(c) for c in "!?#$%&*|<>=_~^@\\/{}[]"], "blank": [9, 10, 13, 32]}


def surface_features(texts: list[str]) -> np.ndarray:
    """One row per text: shares of capitals, digits, marks and blanks, repeated neighbours, word length, length."""
    sizes = np.array([len(t.encode("utf-8", "surrogatepass")) for t in texts])
    data = np.frombuffer("".join(texts).encode("utf-8", "surrogatepass"), np.uint8)
    ends = np.concatenate([[0], np.cumsum(sizes)])
    columns = []
    for codes in _CLASSES.values():
        member = np.zeros(256, bool)
        member[list(codes)] = True
        columns.append(np.diff(np.concatenate([[0], np.cumsum(member[data])])[ends]) / np.maximum(sizes, 1))
    hashes, text, count = words(texts)
    again = (hashes[1:] == hashes[:-1]) & (text[1:] == text[:-1])
    columns.append(np.bincount(text[1:][again], minlength=len(texts)) / np.maximum(count, 1))
    columns.append(np.minimum(sizes / np.maximum(count, 1), 40) / 10)
    columns.append(np.log1p(sizes) / 10)
    x = np.stack(columns, axis=1)
    return np.hstack([np.ones((len(texts), 1)), x, x[:, :6] ** 2])


def fit_evidence(sample: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality") -> tuple[float, ...]:
    """Weights of the logistic model, fitted by Newton steps on a bounded sample of labelled rows.

    The caller bounds the rows of ``sample``; only their features and labels reach the
    driver.  Without both labels the model gives every text the same odds.
    """

    def start():
        def work(ids: pa.Array, texts: list[str]) -> list[pa.Array]:
            x = surface_features(texts)
            return [ids, pa.ListArray.from_arrays(np.arange(len(x) + 1, dtype=np.int32) * x.shape[1], x.ravel())]

        return work

    rows = over_texts(sample.filter(F.col(label_col).isNotNull()), id_col, text_col, "id long, features array<double>", start, [label_col]).collect()
    x = np.array([r.features for r in rows]) if rows else surface_features([""])[:0]
    y = np.array([r[label_col] for r in rows], np.float64)
    w = np.zeros(x.shape[1])
    for _ in range(30 if 0 < y.sum() < len(y) else 0):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        h = (x * (p * (1 - p))[:, None]).T @ x + 0.05 * np.eye(len(w))
        w += np.linalg.solve(h, x.T @ (y - p) - 0.05 * w)
    return tuple(w.tolist())


def document_evidence(
    docs: DataFrame, weights: tuple[float, ...], id_col: str = "doc_id", text_col: str = "text", carry: list[str] | None = None
) -> DataFrame:
    """Probability from the text alone that a document is good: (id, evidence, carried columns)."""

    def start():
        return lambda ids, texts: [ids, pa.array(1 / (1 + np.exp(-np.clip(surface_features(texts) @ np.array(weights), -8, 8))))]

    return over_texts(docs, id_col, text_col, "id long, evidence double", start, carry).withColumnRenamed("id", id_col)


def _logit(p: Column) -> Column:
    p = F.least(F.greatest(p, F.lit(1e-4)), F.lit(1 - 1e-4))
    return F.log(p / (1 - p))


def _strength(groups: DataFrame) -> float:
    """Prior weight, in documents, that fits the spread of group means around the level above.

    Moment estimate: the weighted variance of the means less what chance explains.
    """
    n, s, up = F.col("n"), F.col("s"), F.col("above")
    row = groups.agg(
        F.sum(n * (s / n - up) ** 2).alias("between"), F.sum(up * (1 - up)).alias("chance"), F.sum(n * up * (1 - up)).alias("total")
    ).first()
    if not row.total:
        return 1.0
    spread = max((row.between - row.chance) / row.total, 1e-4)
    return float(min(max(1 / spread - 1, 1.0), 1e4))


def site_quality(evidence: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Combine each document's evidence with the posteriors of its host and path.

    ``evidence`` has the id, host, path and evidence, and should be stored, as it is
    read several times.  Returns (id, host, path, evidence, host_posterior,
    path_posterior, quality, keep); ``keep`` means a quality of at least a half.  Null
    hosts and paths form sites of their own.  An empty table gives an empty result.
    """
    paths = evidence.groupBy(F.col("host").alias("h"), F.col("path").alias("p")).agg(F.count("*").alias("n"), F.sum("evidence").alias("s"))
    whole = paths.agg(F.sum("n"), F.sum("s")).first()
    mean = float(whole[1] / whole[0]) if whole[0] else 0.5
    hosts = paths.groupBy("h").agg(F.sum("n").alias("n"), F.sum("s").alias("s")).withColumn("above", F.lit(mean))
    host_weight = _strength(hosts)
    hosts = hosts.select(F.col("h").alias("host_of"), F.col("n").alias("host_n"), F.col("s").alias("host_s"))
    hosts = hosts.withColumn("above", (F.col("host_s") + host_weight * mean) / (F.col("host_n") + host_weight))
    paths = paths.join(hosts, F.col("h").eqNullSafe(F.col("host_of")))
    path_weight = _strength(paths)
    rows = evidence.join(paths.drop("above"), F.col("host").eqNullSafe(F.col("h")) & F.col("path").eqNullSafe(F.col("p")), "left")
    # A document's own evidence counts once, so its site is judged by the others.
    own = F.col("evidence")
    rows = rows.withColumn("above", (F.col("host_s") - own + host_weight * mean) / (F.col("host_n") - 1 + host_weight))
    rows = rows.withColumn("posterior", (F.col("s") - own + path_weight * F.col("above")) / (F.col("n") - 1 + path_weight))
    odds = _logit(own) + _logit(F.col("posterior")) - _logit(F.lit(mean))
    rows = rows.withColumn("quality", 1 / (1 + F.exp(-odds)))
    return rows.select(
        id_col, "host", "path", "evidence", F.col("above").alias("host_posterior"), F.col("posterior").alias("path_posterior"), "quality", (F.col("quality") >= 0.5).alias("keep")
    )
