"""Document quality from a linear-chain conditional random field over lines.

Every line is good or bad, judged by which characters it is made of, by its length, by how often it
repeats words, and by the same of the lines beside it; neighbouring lines tend to agree. The chance of each line being good comes from
the forward-backward algorithm, and a document's score is their mean, weighted by line length. The model
is fitted to whole labelled documents, all of whose lines take the document's label, however long they are.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from operator import eq

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meteostar.llm.stored import stored

TRAINING_DOCS = 4000  # labelled documents at most that the model is fitted to
COLLECTED_LINES = 400_000  # a larger sample (504 bytes a line) stays in Spark, whose tasks sum the gradients
GOOD = 0.7
CHAIN_LINES = 64  # longer documents are several chains while fitting
STEPS, PACE, DECAY = 200, 0.05, 1e-3
SLICE = 1 << 18  # bytes counted at a time

#: Byte classes: small letters, capitals, digits, blanks, bytes of other characters, controls, then each
#: punctuation mark by itself.
PUNCTUATION = bytes(b for b in range(33, 127) if not chr(b).isalnum())
CLASSES = 6 + len(PUNCTUATION)
CLASS_OF = np.full(256, 5, dtype=np.int64)
CLASS_OF[ord("a"):ord("z") + 1] = 0
CLASS_OF[ord("A"):ord("Z") + 1] = 1
CLASS_OF[ord("0"):ord("9") + 1] = 2
CLASS_OF[ord(" ")] = 3
CLASS_OF[128:] = 4
CLASS_OF[list(PUNCTUATION)] = 6 + np.arange(len(PUNCTUATION))
FEATURES = 3 * (CLASSES + 4)


def line_features(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """A row of FEATURES for each line of the text, and the lines' lengths in bytes.

    NULL and empty texts are one empty line.
    """
    data = np.frombuffer((text or "").encode("utf-8", "surrogatepass"), np.uint8)
    lines = int((data == 10).sum()) + 1
    counts, line = np.zeros((lines, CLASSES)), 0
    for i in range(0, len(data), SLICE):
        part = data[i:i + SLICE]
        ends = part == 10
        of = np.cumsum(ends) - ends
        own = int(of[-1]) + 1
        counts[line:line + own] += np.bincount((of * CLASSES + CLASS_OF[part])[~ends], minlength=own * CLASSES).reshape(own, CLASSES)
        line += int(ends.sum())
    sizes = counts.sum(axis=1)
    words = [w.split() for w in (text or "").split("\n")]
    fresh = [(1 - len(set(w)) / len(w), sum(map(eq, w, w[1:])) / len(w)) if w else (0.0, 0.0) for w in words]
    own = np.column_stack([
        np.sqrt(counts / np.maximum(sizes, 1)[:, None]), np.log1p(sizes) / 5, np.log1p(sizes / (counts[:, 3] + 1)), fresh],
    ).astype(np.float32)
    none = np.zeros((1, own.shape[1]), dtype=np.float32)
    return np.hstack([own, np.vstack([none, own[:-1]]), np.vstack([own[1:], none])]), sizes


@dataclass
class Chain:
    """weights and offset give a line's log-odds of being good, links[x, y] the affinity of x before y."""

    weights: np.ndarray
    offset: float
    links: np.ndarray

    def sides(self, scores: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Forward and backward log-odds of every line; chains must come longest first."""
        t = self.links
        ahead, behind = scores.copy(), np.zeros_like(scores)
        active = np.searchsorted(-lengths, -np.arange(1, lengths[0] + 1), side="right") if len(lengths) else []
        for k in range(1, len(active)):
            at = starts[:active[k]] + k
            a = ahead[at - 1]
            ahead[at] += np.logaddexp(a + t[1, 1], t[0, 1]) - np.logaddexp(a + t[1, 0], t[0, 0])
        for k in range(len(active) - 1, 0, -1):
            at = starts[:active[k]] + k
            b = behind[at] + scores[at]
            behind[at - 1] = np.logaddexp(b + t[1, 1], t[1, 0]) - np.logaddexp(b + t[0, 1], t[0, 0])
        return ahead, behind

    def score(self, texts: list[str | None]) -> np.ndarray:
        """Each text's share of good lines, weighted by their lengths and their chance of being good."""
        if not texts:
            return np.zeros(0)
        rows, sizes = [], []
        for text in texts:
            features, size = line_features(text)
            rows.append(features @ self.weights + self.offset)
            sizes.append(size + 1)
        lengths = np.array([len(r) for r in rows])
        order = np.argsort(-lengths, kind="stable")
        lengths = lengths[order]
        starts = np.cumsum(lengths) - lengths
        ahead, behind = self.sides(np.concatenate([rows[i] for i in order]), starts, lengths)
        good = 1 / (1 + np.exp(-np.clip(ahead + behind, -50, 50)))
        weight = np.concatenate([sizes[i] for i in order])
        out = np.zeros(len(texts))
        out[order] = np.add.reduceat(good * weight, starts) / np.add.reduceat(weight, starts)
        return out


class Sample:
    """Labelled chains, each as (line features, label)."""

    def __init__(self, chains: list[tuple[np.ndarray, int]]):
        chains = sorted(chains, key=lambda c: -len(c[0]))
        self.lengths = np.array([len(c[0]) for c in chains])
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.rows = np.concatenate([c[0] for c in chains]).astype(np.float32)
        self.wanted = np.repeat(np.array([c[1] for c in chains]), self.lengths)
        inner = np.ones(len(self.rows), dtype=bool)
        inner[self.starts] = False  # lines with one before them
        self.after = np.flatnonzero(inner)
        self.same = np.bincount(self.wanted[self.after], minlength=2)

    def slope(self, chain: Chain) -> np.ndarray:
        """The gradient of the labels' log-likelihood, summed over the chains."""
        scores = (self.rows @ chain.weights).astype(float) + chain.offset
        ahead, behind = chain.sides(scores, self.starts, self.lengths)
        miss = self.wanted - 1 / (1 + np.exp(-np.clip(ahead + behind, -50, 50)))
        a, b = ahead[self.after - 1], scores[self.after] + behind[self.after]
        pairs = np.stack([chain.links[0, 0] + 0 * a, chain.links[0, 1] + b, a + chain.links[1, 0], a + b + chain.links[1, 1]])
        pairs = np.exp(pairs - pairs.max(axis=0))
        links = np.array([self.same[0], 0, 0, self.same[1]]) - (pairs / pairs.sum(axis=0)).sum(axis=1)
        return np.concatenate([miss.astype(np.float32) @ self.rows, [miss.sum()], links])


def fit(slope: Callable[[Chain], np.ndarray], chains: int) -> Chain:
    """The chain that makes the labels likeliest, by gradient ascent on the slope summed over so many chains."""
    def made(values: np.ndarray) -> Chain:
        return Chain(values[:FEATURES].astype(np.float32), float(values[FEATURES]), values[FEATURES + 1:].reshape(2, 2))

    values, moment, spread = (np.zeros(FEATURES + 5) for _ in range(3))
    for step in range(1, STEPS + 1):
        rise = slope(made(values)) / chains - DECAY * values
        moment = 0.9 * moment + 0.1 * rise
        spread = 0.99 * spread + 0.01 * rise**2
        values = values + PACE * (moment / (1 - 0.9**step)) / (np.sqrt(spread / (1 - 0.99**step)) + 1e-8)
    return made(values)


def _sample(rows: list[bytes], labels: list[int]) -> Sample:
    return Sample([(np.frombuffer(r, np.float32).reshape(-1, FEATURES), label) for r, label in zip(rows, labels)])


def _slope_in_tasks(chains: DataFrame, chain: Chain) -> np.ndarray:
    """The slope over a table of chains, of which each task returns one sum."""
    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(FEATURES + 5)
        for batch in batches:
            if batch.num_rows:
                total += _sample(batch.column(0).to_pylist(), batch.column(1).to_pylist()).slope(chain)
        yield pa.RecordBatch.from_arrays([pa.array([total.tolist()], pa.list_(pa.float64()))], ["slope"])

    return np.sum([r["slope"] for r in chains.select("rows", "label").mapInArrow(summed, "slope array<double>").collect()], axis=0)


def held_out(doc_id: Column) -> Column:
    """Documents that no model is fitted to: a quarter, by the checksum of the id."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 4 == 2, F.lit(False))


def learned(docs: DataFrame, labels: DataFrame, most: int = TRAINING_DOCS, collected: int = COLLECTED_LINES) -> Chain:
    """A model from at most `most` labelled documents that are not held out, picked by hash of the id.

    labels has doc_id and quality (1 good, 0 bad); other values, NULLs and contradicting rows are left out.
    Of rows with the same id, the one with the smallest text counts. All lines of the documents are used:
    up to `collected` lines are fitted to in one process, more in Spark tasks.
    """
    known = (labels.filter("quality in (0, 1) and doc_id is not null").filter(~held_out(F.col("doc_id")))
             .groupBy("doc_id").agg(F.min("quality").alias("label"), F.max("quality").alias("other"))
             .filter("label = other").select("doc_id", "label"))
    chosen = known.join(docs.select("doc_id"), "doc_id", "left_semi").orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)

    def chains(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc_id, label, text in zip(batch.column(0), batch.column(1), batch.column(2)):
                rows = line_features(text.as_py())[0]
                for first in range(0, len(rows), CHAIN_LINES):
                    part = rows[first:first + CHAIN_LINES]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([doc_id.as_py()], batch.column(0).type), pa.array([first], pa.int64()), pa.array([len(part)], pa.int64()),
                         pa.array([label.as_py()], pa.int32()), pa.array([part.tobytes()], pa.binary())],
                        ["doc_id", "first", "n", "label", "rows"])

    texts = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").groupBy("doc_id").agg(
        F.first("label").cast("int").alias("label"), F.min("text").alias("text"))
    id_type = texts.schema["doc_id"].dataType.simpleString()
    sample = stored(docs.sparkSession, texts.mapInArrow(chains, f"doc_id {id_type}, first long, n long, label int, rows binary"), "training_lines")
    count, lines = sample.agg(F.count(F.lit(1)), F.coalesce(F.sum("n"), F.lit(0))).first()
    if not count:
        return Chain(np.zeros(FEATURES, np.float32), 0.0, np.zeros((2, 2)))
    if lines > collected:
        return fit(lambda chain: _slope_in_tasks(sample, chain), count)
    found = sorted(sample.collect(), key=lambda r: (r["doc_id"], r["first"]))
    return fit(_sample([r["rows"] for r in found], [r["label"] for r in found]).slope, count)


def quality(text: Column, model: Chain) -> Column:
    """The score of a text column, from 0 to 1; NULL and empty texts are judged as one empty line."""
    @F.pandas_udf("double")
    def scored(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series(model.score(batch.tolist()))

    return scored(text)


def quality_scores(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """One row per row of docs: doc_id, held_out, score, predicted (1 from a score of GOOD on).

    Repeated rows are scored alike, NULL ids too; without labels every score is 0.5; other columns are
    ignored.
    """
    model = learned(docs, labels)
    return docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), quality(F.col("text"), model).alias("score")).withColumn(
        "predicted", (F.col("score") >= GOOD).cast("int"))


def keep_good(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """docs without those that score below GOOD; its columns are unchanged."""
    return docs.filter(quality(docs["text"], learned(docs, labels)) >= GOOD)
