"""Grade texts with an ordinal regression on hashed words, learned from graded examples."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.llm.hashing import ASCII_LOWER, SLICE, mixed, word_parts

FEATURE_BITS = 20
#: Probability of the best grade from which a text is kept.
KEEP_FROM = 0.8
#: Bytes of letters in ASCII and of all characters beyond it.
LETTER = np.array([chr(c).isalpha() or c >= 0x80 for c in range(256)])
#: Texts as lower-case letters only, and as everything but letters.
LETTERS = np.where(LETTER, ASCII_LOWER, 0x20).astype(np.uint8)
MARKS = np.where(LETTER, 0x20, np.arange(256)).astype(np.uint8)


class Model(NamedTuple):
    """One weight per feature for all grades, and rising thresholds between the grades."""

    weights: np.ndarray
    thresholds: np.ndarray

    def at_least(self, score: np.ndarray) -> np.ndarray:
        """For each score the probabilities of grades 1, 2, ... or better."""
        return 1 / (1 + np.exp(np.clip(self.thresholds - score[:, None], -50, 50)))


def text_features(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct hashed features of each text, as text number and feature.

    Features are the words without case and marks, the marks between them, and what
    tenth of the words are different ones.
    """
    n, found, total = len(texts), [np.zeros(0, np.int64)], np.zeros(len(texts), np.int64)
    data, ends = np.frombuffer(b"\n".join([*texts, b""]), np.uint8), np.cumsum([len(t) + 1 for t in texts])
    for salt, table in enumerate((LETTERS, MARKS)):
        for start, _, value in word_parts(data, table):
            text = np.searchsorted(ends, start, "right")
            feature = (mixed(value + np.uint64(salt)) >> np.uint64(64 - FEATURE_BITS)).astype(np.int64)
            found.append(np.unique((text << FEATURE_BITS) | feature))
            if table is LETTERS:
                total += np.bincount(text, minlength=n)
        found = [np.unique(np.concatenate(found))]
        if table is LETTERS:
            different = np.bincount(found[0] >> FEATURE_BITS, minlength=n)
            letters, found = found, []
    variety = mixed((10 * different // np.maximum(total, 1)).astype(np.uint64)) >> np.uint64(64 - FEATURE_BITS)
    pairs = np.concatenate([*letters, (np.arange(n) << FEATURE_BITS) | variety.astype(np.int64), *found])
    return pairs >> FEATURE_BITS, pairs & ((1 << FEATURE_BITS) - 1)


def in_slices(texts: pa.Array) -> Iterator[tuple[int, list[bytes]]]:
    """The texts as UTF-8, about a megabyte at a time, with the number of the first; NULL is empty."""
    held, size, first = [], 0, 0
    for i, text in enumerate(texts):
        held.append(text.as_buffer().to_pybytes() if text.is_valid else b"")
        size += len(held[-1])
        if size >= SLICE:
            yield first, held
            held, size, first = [], 0, i + 1
    if held:
        yield first, held


def fit_ordinal(text: np.ndarray, feature: np.ndarray, grade: np.ndarray, n_grades: int, steps: int = 300, noise: float = 0.5) -> Model:
    """Cumulative-link regression: P(grade >= k) = sigmoid(score - threshold k), with one score for all k.

    Features are scaled by how rare they are, and a weight stays 0 unless its feature
    goes with grades more than the best of all features would by chance (an L1 penalty
    of ``noise`` times that level).  The chosen features are then fitted again with
    little penalty.  Accelerated proximal gradient steps; features in fewer than three
    texts are left out.
    """
    n, k = grade.size, n_grades - 1
    share = np.array([np.mean(grade > j) if n else 0.5 for j in range(k)])
    thresholds = -np.log((share + 0.01) / (1.01 - share))
    weights = np.zeros(1 << FEATURE_BITS, np.float32)
    seen = np.bincount(feature, minlength=1 << FEATURE_BITS)
    use = seen[feature] >= 3
    if not use.any():
        return Model(weights, thresholds)
    text, (known, feature) = text[use], np.unique(feature[use], return_inverse=True)
    scale = np.sqrt(n / seen[known])
    each = scale[feature]
    reached = grade[:, None] > np.arange(k)
    beside = (np.arange(k) == grade[:, None] - 1) | (np.arange(k) == grade[:, None])

    def slopes(score: np.ndarray, t: np.ndarray) -> np.ndarray:
        """Derivative of -log P(grade), a difference of two tails, by each threshold."""
        p = Model(weights, t).at_least(score)
        tails = np.concatenate([np.ones((n, 1)), p, np.zeros((n, 1))], axis=1)
        own = np.maximum(tails[np.arange(n), grade] - tails[np.arange(n), grade + 1], 1e-9)
        return p * (1 - p) / own[:, None] * np.where(reached, 1.0, -1.0) * beside

    forward = lambda u: np.bincount(text, u[feature] * each, n)
    backward = lambda r: np.bincount(feature, r[text] * each, known.size) / n
    u = np.ones(known.size)
    for _ in range(15):  # largest curvature, by power iteration
        u = backward(forward(u / np.linalg.norm(u)))
    step = 2 / np.linalg.norm(u)
    penalty = noise * np.sqrt(2 * np.log(known.size + 1) / n) * np.sqrt(np.mean(slopes(np.zeros(n), thresholds).sum(1) ** 2))
    u = ahead = np.zeros(known.size)
    t = t_ahead = thresholds
    pace = 1.0
    for i in range(2 * steps):
        if i == steps:  # the features are chosen; now fit their weights with little penalty
            chosen, penalty, pace, ahead, t_ahead = u != 0, penalty / 20, 1.0, u, t
            keep = chosen[feature]
            text, feature, each = text[keep], feature[keep], each[keep]
        r = slopes(forward(ahead), t_ahead)
        moved = ahead + step * backward(r.sum(1))
        new = np.sign(moved) * np.maximum(np.abs(moved) - step * penalty, 0)
        t_new = np.maximum.accumulate(t_ahead - r.mean(0))
        next_pace = (1 + np.sqrt(1 + 4 * pace**2)) / 2
        ahead, t_ahead = new + (pace - 1) / next_pace * (new - u), t_new + (pace - 1) / next_pace * (t_new - t)
        u, t, pace = new, t_new, next_pace
    weights[known] = u * scale
    return Model(weights, t)


def learn_grades(
    docs: DataFrame, id_col: str, text_col: str, grades: DataFrame, grade_col: str, n_grades: int, examples: int = 10_000
) -> Model:
    """Fit a model to at most ``examples`` graded documents, picked by hash of their id.

    ``grades`` has ``id_col`` and ``grade_col`` (0 is worst); rows with NULL in either
    are ignored, and of several grades for one id the lowest counts.  Only the
    examples' features reach the driver.  Without examples every text gets even odds.
    """
    g = grades.select(F.col(id_col).alias("id"), F.col(grade_col).cast("int").alias("grade")).dropna()
    g = g.groupBy("id").agg(F.min("grade").alias("grade")).orderBy(F.xxhash64("id"), "id").limit(examples)
    ids = docs.sparkSession.createDataFrame(g.collect(), g.schema)
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(F.broadcast(ids), "id")

    def examples_of(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, some in in_slices(batch.column(0)):
                text, feature = text_features(some)
                grade = batch.column(1).slice(first, len(some)).to_numpy()
                columns = [pa.array([x.astype(np.int32).tobytes()]) for x in (grade, text, feature)]
                yield pa.RecordBatch.from_arrays(columns, names=["grade", "text", "feature"])

    grade, text, feature, n = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], 0
    for p in texts.select("text", "grade").mapInArrow(examples_of, "grade binary, text binary, feature binary").collect():
        grade.append(np.frombuffer(p.grade, np.int32))
        text.append(np.frombuffer(p.text, np.int32) + n)
        feature.append(np.frombuffer(p.feature, np.int32))
        n += grade[-1].size
    return fit_ordinal(np.concatenate(text), np.concatenate(feature), np.concatenate(grade), n_grades)


def _tails(texts: pa.Array, model: Model) -> tuple[np.ndarray, np.ndarray]:
    """Score of each text, and its probabilities of grades 1, 2, ... or better."""
    scores = [np.zeros(0)]
    for _, some in in_slices(texts):
        text, feature = text_features(some)
        scores.append(np.bincount(text, model.weights[feature], len(some)))
    score = np.concatenate(scores)
    return score, model.at_least(score)


def grade_texts(docs: DataFrame, id_col: str, text_col: str, model: Model, keep_from: float = KEEP_FROM) -> DataFrame:
    """Grade every text with ``model``.

    Returns ``id_col, score, expected_grade, p_best`` (probability of the best grade)
    and ``kept`` (``p_best`` at least ``keep_from``), a row per input row.  A NULL text
    is graded as an empty one; NULL and repeated ids are kept; an empty table gives an
    empty result; other columns are not carried.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    names = ["id", "score", "expected_grade", "p_best", "kept"]

    def grade(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            score, tails = _tails(batch.column(1), shared.value)
            figures = [pa.array(x) for x in (score, tails.sum(1), tails[:, -1], tails[:, -1] >= keep_from)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *figures], names=names)

    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    return texts.mapInArrow(grade, "id long, score double, expected_grade double, p_best double, kept boolean").withColumnRenamed("id", id_col)


def keep_best(docs: DataFrame, text_col: str, model: Model, keep_from: float = KEEP_FROM) -> DataFrame:
    """The rows of ``docs``, all columns as they are, whose text has the best grade with a probability of ``keep_from``.

    Rows are judged one by one in the pass that grades them; nothing is shuffled.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    at = docs.columns.index(text_col)

    def keep(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(_tails(batch.column(at), shared.value)[1][:, -1] >= keep_from))

    return docs.mapInArrow(keep, docs.schema)
