"""Logistic regression over a large vocabulary whose weights stay in the tasks.

Spark ML's optimizer gathers a gradient as long as the vocabulary on the driver at
every evaluation. Here weights, gradients and the optimizer's history are cut into
blocks of terms that stay distributed. Each evaluation hands the weights to the tasks
that hold the rows and sums the gradient by block; the driver receives only the loss
and the products of the history's vectors, and steers the descent by these
(vector-free L-BFGS, Chen et al. 2014). The objective is that of Spark ML's
``LogisticRegression``: standardised terms, an intercept without penalty, the mean
loss, the same starting point, line search and stopping rules.
"""

from __future__ import annotations

from collections.abc import Generator, Iterable, Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
from pyspark import RDD, StorageLevel
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.common import _py2java
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HISTORY = 10  # steps that the descent direction remembers
CHUNK = 1_000_000  # entries (terms of rows) that a task computes at once
BLOCK = 65_536  # terms of a block, unless the session has fewer cores
CHECKPOINT_EVERY = 20  # evaluations
MAX_TRIALS = 10  # of a line search, before and after it has found a bracket
FLAT_STEPS = 20  # iterations over which the loss must have stopped falling


class Move(NamedTuple):
    """What the driver tells the blocks of one model before an evaluation: whether the
    last trial is accepted, how many steps to remember, and the next trial as a
    ``step`` along the combination ``mix`` of the remembered vectors."""
    accept: bool
    remember: int
    mix: np.ndarray | None
    step: float


class Block(NamedTuple):
    """One model's vectors over one block of terms; ``steps`` and ``changes`` (of the
    gradient) have the newest first."""
    at: np.ndarray
    gradient: np.ndarray
    steps: list[np.ndarray]
    changes: list[np.ndarray]
    trial: np.ndarray
    trial_gradient: np.ndarray


class SearchFailed(Exception):
    """No acceptable step was found along a direction."""


def place(key: int) -> int:
    """Partition of a key; rows, weights and sums that meet share it."""
    return key


def packed(key: int, rows: Iterable, intercept: int) -> Iterator[tuple]:
    """``(features, label)`` rows as chunks of arrays, with keys from ``key`` on: labels,
    then row, term and count of each entry. The intercept is a term that every row
    holds once."""
    def chunk():
        sizes = [len(v.indices) + 1 for v, _ in held]
        terms = np.concatenate([np.append(v.indices, intercept) for v, _ in held]).astype(np.int32)
        counts = np.concatenate([np.append(v.values, 1.0) for v, _ in held]).astype(np.float32)
        labels = np.array([label for _, label in held], float)
        return labels, np.repeat(np.arange(len(held), dtype=np.int32), sizes), terms, counts

    held, entries = [], 0
    for row in rows:
        held.append(row)
        entries += len(row[0].indices) + 1
        if entries >= CHUNK:
            yield key, chunk()
            held, entries, key = [], 0, key + 1
    if held:
        yield key, chunk()


def term_moments(chunks: Iterable[tuple], parts: int, width: int) -> Iterator[tuple]:
    """Sums and sums of squares of every term's counts, by block."""
    sums = np.zeros((2, parts * width))
    for _, (_, _, terms, counts) in chunks:
        sums[0] += np.bincount(terms, counts, parts * width)
        sums[1] += np.bincount(terms, np.square(counts, dtype=float), parts * width)
    for block in range(parts):
        yield block, sums[:, block * width:(block + 1) * width]


def first_blocks(block: int, sums: np.ndarray, rows: int, odds: float, intercept: int,
                 models: int) -> tuple:
    """A block's scales and centres, and its models before the first evaluation: all
    weights 0 and the intercept at the logarithm of the odds."""
    width = sums.shape[1]
    centres = sums[0] / rows
    spread = np.sqrt(np.maximum(sums[1] - sums[0] * centres, 0) / max(rows - 1, 1))
    scales = np.divide(1.0, spread, out=np.zeros(width), where=spread > 0)
    centres, start, zeros = centres * scales, np.zeros(width), np.zeros(width)
    own = intercept - block * width
    if 0 <= own < width:
        scales[own], centres[own], start[own] = 1.0, 0.0, odds
    return block, (scales, centres, {m: Block(start, zeros, [], [], start, zeros) for m in range(models)})


def moved(state: tuple, moves: dict[int, Move]) -> tuple:
    """A block with the next trial of every model in ``moves``; others are left out."""
    block, (scales, centres, models), *_ = state
    following = {}
    for m, move in moves.items():
        at, gradient, steps, changes, trial, trial_gradient = models[m]
        if move.accept:
            steps, changes = [trial - at, *steps], [trial_gradient - gradient, *changes]
            at, gradient = trial, trial_gradient
        steps, changes = steps[:move.remember], changes[:move.remember]
        if move.mix is not None:
            trial = at + move.step * (move.mix @ np.array([*steps, *changes, gradient]))
        following[m] = Block(at, gradient, steps, changes, trial, trial_gradient)
    return block, (scales, centres, following)


def sent_weights(state: tuple, moves: dict[int, Move], parts: int) -> Iterator[tuple]:
    """A block's next trial weights of the unscaled terms, for each part of the rows."""
    block, (scales, centres, models) = moved(state, moves)
    weights = {m: (b.trial * scales, -(b.trial @ centres)) for m, b in models.items()}
    for part in range(parts):
        yield part, (block, weights)


def summed_gradients(records: Iterable[tuple], parts: int, width: int) -> Iterator[tuple]:
    """Loss, residual and gradient sums over one part of the rows, by block of terms.
    The weights come before the rows."""
    weights, totals = {}, {}
    for _, record in records:
        if isinstance(record[1], dict):
            block, sent = record
            for m, (values, offset) in sent.items():
                whole, offsets = weights.setdefault(m, (np.zeros(parts * width), []))
                whole[block * width:(block + 1) * width] = values
                offsets.append(offset)
                totals.setdefault(m, [0.0, 0.0, np.zeros(parts * width)])
            continue
        labels, rows, terms, counts = record
        for m, (whole, offsets) in weights.items():
            margins = np.bincount(rows, whole[terms] * counts, len(labels)) + sum(offsets)
            residuals = np.exp(-np.logaddexp(0, -margins)) - labels
            totals[m][0] += float((np.logaddexp(0, margins) - labels * margins).sum())
            totals[m][1] += float(residuals.sum())
            totals[m][2] += np.bincount(terms, residuals[rows] * counts, parts * width)
    for block in range(parts):
        yield block, {m: (loss, residual, sums[block * width:(block + 1) * width])
                      for m, (loss, residual, sums) in totals.items()}


def evaluated(records: Iterable[tuple], moves: dict[int, Move], rows: int,
              penalties: Sequence[float], width: int, intercept: int) -> Iterator[tuple]:
    """A block, moved, with the gradient at its trials, and what the driver needs of it: the loss
    of the rows, the penalty, and the products of the vectors that the history would hold
    if the trial were accepted."""
    records, sums = iter(records), {}
    block, (scales, centres, models) = moved(next(records), moves)
    for _, record in records:
        for m, part in record.items():
            sums[m] = [a + b for a, b in zip(sums[m], part)] if m in sums else part
    following, results = {}, {}
    for m, (loss, residual, gradient) in sums.items():
        old = models[m]
        penalised = old.trial.copy()
        if 0 <= intercept - block * width < width:
            penalised[intercept - block * width] = 0.0
        gradient = (gradient * scales - residual * centres) / rows + penalties[m] * penalised
        following[m] = old._replace(trial_gradient=gradient)
        basis = np.array([old.trial - old.at, *old.steps[:HISTORY - 1],
                          gradient - old.gradient, *old.changes[:HISTORY - 1], gradient])
        results[m] = loss / rows, penalties[m] / 2 * (penalised @ penalised), basis @ basis.T
    yield block, (scales, centres, following), results


def direction(products: np.ndarray) -> np.ndarray:
    """The L-BFGS direction as a combination of steps, changes and gradient, from the
    products of these vectors with one another."""
    size = len(products) // 2
    mix, shares = np.zeros(len(products)), np.zeros(size)
    mix[-1] = 1.0
    curvature = np.array([products[i, size + i] for i in range(size)])
    if size and not (curvature[0] >= 0 and np.all(curvature != 0)):
        raise SearchFailed
    for i in range(size):
        shares[i] = products[i] @ mix / curvature[i]
        mix[size + i] -= shares[i]
    if size:
        mix *= curvature[0] / products[size, size]
    for i in reversed(range(size)):
        mix[i] += shares[i] - products[size + i] @ mix / curvature[i]
    return -mix


def between(a: tuple, b: tuple) -> float:
    """Minimum of the cubic through two (step, loss, slope) points, kept off their ends."""
    (s, f, d), (t, g, e) = sorted((a, b))
    first = d + e - 3 * (f - g) / (s - t)
    second = np.sqrt(max(first * first - d * e, 0.0))
    found = t - (t - s) * (e + second - first) / (e - d + 2 * second)
    return float(min(max(found, s + 0.1 * (t - s)), s + 0.9 * (t - s)))


def line_search(loss: float, slope: float, step: float) -> Generator[float, tuple, None]:
    """Yields steps to try and is sent their (step, loss, slope), until the last one
    fulfils the strong Wolfe conditions."""
    def too_high(point):
        return point[1] > loss + 1e-4 * point[0] * slope

    if not slope <= 0:
        raise SearchFailed
    low, high = (0.0, loss, slope), None
    for trial in range(MAX_TRIALS):
        point = yield step
        if not np.isfinite(point[1]):
            step /= 2
            continue
        if too_high(point) or (point[1] >= low[1] and trial):
            high = point
            break
        if abs(point[2]) <= 0.9 * abs(slope):
            return
        if point[2] >= 0:
            low, high = point, low
            break
        low, step = point, step * 1.5
    if high is None:
        raise SearchFailed
    for _ in range(MAX_TRIALS):
        point = yield between(low, high)
        if too_high(point) or point[1] >= low[1]:
            high = point
            continue
        if abs(point[2]) <= 0.9 * abs(slope):
            return
        if point[2] * (high[0] - low[0]) >= 0:
            high = low
        low = point
    raise SearchFailed


def descent(max_iter: int, tolerance: float) -> Generator[Move, tuple, bool]:
    """Yields the moves of one model and is sent loss and products of each trial. Returns
    whether the last trial is the result, or else the point before it."""
    loss, products = yield Move(False, 0, None, 0.0)
    first, losses, accept, failed, iteration = loss, [np.inf], True, False, 0
    products = products[-1:, -1:]
    while iteration < max_iter:
        size = len(products) // 2
        norm = np.sqrt(products[-1, -1])
        if norm <= max(tolerance * abs(loss), 1e-8):
            break
        try:
            mix = direction(products)
            slope = float(mix @ products[-1])
            search = line_search(loss, slope, 1.0 if iteration else 1 / np.sqrt(mix @ products @ mix))
            step = next(search)
            while True:
                trial_loss, trial_products = yield Move(accept, size, mix, step)
                accept = False
                try:
                    step = search.send((step, trial_loss, trial_products[0, -1] / step))
                except StopIteration:
                    break
            if step * norm < 1e-10:
                raise SearchFailed
        except SearchFailed:
            if failed:
                break
            failed, products = True, products[-1:, -1:]
            continue
        accept, failed, iteration = True, False, iteration + 1
        loss, products = trial_loss, trial_products
        losses = [*losses, loss][-FLAT_STEPS:]
        if abs(loss - max(losses)) <= tolerance * abs(first):
            break
    return accept


def fit_weights(rows: DataFrame, size: int, penalties: Sequence[float], max_iter: int,
                tolerance: float) -> list[tuple[np.ndarray, float]]:
    """Weights and intercept for each L2 penalty. ``rows`` have ``features`` (a sparse
    vector of ``size`` terms), ``label`` (0 or 1, both present) and ``length``, the number
    of words. The penalties share each pass over the rows."""
    count, positive, words = rows.agg(F.count(F.lit(1)), F.sum("label"), F.sum("length")).first()
    parts = min(rows.sparkSession.sparkContext.defaultParallelism,
                (count + words) // CHUNK + size // BLOCK + 1)
    width, odds, models = size // parts + 1, float(np.log(positive / (count - positive))), len(penalties)
    chunks = (rows.select("features", "label").rdd
              .mapPartitionsWithIndex(partial(packed, intercept=size))
              .partitionBy(parts, place).persist(StorageLevel.MEMORY_AND_DISK))
    state = (chunks.mapPartitions(partial(term_moments, parts=parts, width=width))
             .reduceByKey(np.add, parts, place)
             .map(lambda x: first_blocks(*x, count, odds, size, models), preservesPartitioning=True)
             .persist(StorageLevel.MEMORY_AND_DISK))
    descents = {m: descent(max_iter, tolerance) for m in range(models)}
    moves, found, evaluations = {m: next(d) for m, d in descents.items()}, {}, 0
    try:
        while moves:
            weights = state.flatMap(partial(sent_weights, moves=moves, parts=parts)).partitionBy(parts, place)
            sums = (weights.union(chunks).mapPartitions(partial(summed_gradients, parts=parts, width=width))
                    .partitionBy(parts, place))
            following = state.union(sums).mapPartitions(
                partial(evaluated, moves=moves, rows=count, penalties=penalties, width=width, intercept=size),
                preservesPartitioning=True).persist(StorageLevel.MEMORY_AND_DISK)
            evaluations += 1
            if evaluations % CHECKPOINT_EVERY == 0:
                following.checkpoint()
            results = following.map(lambda x: x[2]).collect()
            state.unpersist()
            state, moves = following, {}
            for m in results[0]:
                loss = results[0][m][0] + sum(r[m][1] for r in results)
                try:
                    moves[m] = descents[m].send((loss, sum(r[m][2] for r in results)))
                except StopIteration as end:
                    found[m] = fitted(state, m, end.value, size)
    finally:
        state.unpersist()
        chunks.unpersist()
    return [found[m] for m in range(models)]


def fitted(state: RDD, model: int, accept: bool, size: int) -> tuple[np.ndarray, float]:
    """A model's weights of the unscaled terms and its intercept."""
    def own(record):
        scales, centres, models = record[1]
        at = models[model].trial if accept else models[model].at
        return record[0], at * scales, at @ centres

    blocks = sorted(state.map(own).collect(), key=lambda x: x[0])
    whole = np.concatenate([b[1] for b in blocks])
    return whole[:size], float(whole[size] - sum(b[2] for b in blocks))


def fit_classifiers(estimator: LogisticRegression, rows: DataFrame, size: int,
                    penalties: Sequence[float]) -> list[LogisticRegressionModel]:
    """What ``estimator`` fits to ``rows`` (see :func:`fit_weights`; its own label column
    is used) at each L2 penalty."""
    settings = [{estimator.regParam: float(p)} for p in penalties]
    if rows.select(estimator.getLabelCol()).distinct().count() < 2:
        return estimator.fit(rows, settings)  # a constant, found without any descent
    context, models = rows.sparkSession.sparkContext, []
    found = fit_weights(rows.withColumnRenamed(estimator.getLabelCol(), "label"), size, penalties, estimator.getMaxIter(), estimator.getTol())
    for setting, (weights, intercept) in zip(settings, found):
        model = LogisticRegressionModel(context._jvm.org.apache.spark.ml.classification.LogisticRegressionModel(
            estimator.uid, _py2java(context, Vectors.dense(weights)), intercept))
        for param, value in estimator.extractParamMap(setting).items():
            model.set(model.getParam(param.name), value)
        models.append(model)
    return models
