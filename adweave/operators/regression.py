"""Linear regression by full-batch gradient descent, in few passes over the data.

The gradient of the squared error depends on the data only through the mean products of label and
features.  With few features, as in labelled-point lines, one aggregation gathers all these products, and the steps
run on them.  With very many, the table of products would be too large.  But descent from zero stays among the
vectors that some multiplications by it reach, so a small table for that space (the Lanczos method) gives the
same weights, and each of its rows takes one pass over the data.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adweave.functions.text import is_decimal_number, strip_chars

FEATURES = 8


def labelled_points(lines: DataFrame, features: int = FEATURES) -> DataFrame:
    """``line, point``: label and features as an array of doubles, null for a bad line.

    A line is parted at every comma and every single blank and must give exactly ``features + 1``
    finite decimal numbers.
    """
    parts = F.split(strip_chars("line", " \t\r"), "[, ]", -1)
    numbers = F.transform(parts, lambda p: F.when(is_decimal_number(p), p.try_cast("double")))
    good = (F.size(parts) == features + 1) & F.forall(numbers, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    return lines.select("line", F.when(good, numbers).alias("point"))


def descend(points: DataFrame, features: int = FEATURES, iterations: int = 100, step: float = 1e-8) -> list[float]:
    """Weights after ``iterations`` steps of ``step / sqrt(t)`` from zero, without intercept; empty without any point."""
    at = [F.col("point")[i] for i in range(features + 1)]
    pairs = [(i, j) for i in range(features + 1) for j in range(max(i, 1), features + 1)]
    row = points.filter("point is not null").agg(F.count("*"), *(F.sum(at[i] * at[j]) for i, j in pairs)).first()
    if not row[0]:
        return []
    means = np.zeros((features + 1, features + 1))
    for (i, j), total in zip(pairs, row[1:], strict=True):
        means[i, j] = means[j, i] = total / row[0]
    return _steps(means[1:, 1:], means[0, 1:], iterations, step).tolist()


def predicted(weights: list[float]):
    """The prediction of a point under ``weights``."""
    return sum((F.col("point")[i + 1] * w for i, w in enumerate(weights)), F.lit(0.0))


def _steps(products: np.ndarray, with_label: np.ndarray, iterations: int, step: float) -> np.ndarray:
    """Weights after gradient steps of ``step / sqrt(t)`` from zero, given the mean products of features and label."""
    weights = np.zeros(len(with_label))
    for t in range(1, iterations + 1):
        weights -= step / np.sqrt(t) * (products @ weights - with_label)
    return weights


def lanczos_descent(product: Callable[[np.ndarray], np.ndarray], with_label: np.ndarray, iterations: int, step: float,
                    passes: int = 8, tolerance: float = 1e-12) -> np.ndarray:
    """The same weights as ``_steps``, where ``product`` multiplies a vector by the mean products of the features.

    Another multiplication is left out once it would add less than ``tolerance`` of the weights' length.
    """
    length = np.linalg.norm(with_label)
    if not length:
        return np.zeros_like(with_label)
    basis, small = [with_label / length], np.zeros((passes + 1, passes + 1))
    for n in range(passes):
        new = product(basis[n])
        small[n, n] = basis[n] @ new
        for _ in range(2):  # twice, against rounding
            for known in basis:
                new = new - (known @ new) * known
        inside = _steps(small[:n + 1, :n + 1], length * np.eye(n + 1)[0], iterations, step)
        rest = np.linalg.norm(new)
        if rest <= tolerance * length or n and abs(inside[-1]) <= tolerance * np.linalg.norm(inside):
            break
        small[n, n + 1] = small[n + 1, n] = rest
        basis.append(new / rest)
    return np.stack(basis[:len(inside)], axis=1) @ inside


def _columns(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Label, and row, index and value of each feature that isn't zero."""
    indices, values = batch.column("indices"), batch.column("values")
    row = np.repeat(np.arange(batch.num_rows), np.diff(indices.offsets.to_numpy()))
    return batch.column("label").to_numpy(), row, indices.flatten().to_numpy(), values.flatten().to_numpy()


def _mean_over_rows(rows: DataFrame, size: int, weigh: Callable[..., np.ndarray], count: int) -> np.ndarray:
    """Mean over the rows of their features times the number that ``weigh`` gives each row."""
    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size)
        for batch in batches:
            label, row, index, value = _columns(batch)
            total += np.bincount(index, value * weigh(label, row, index, value)[row], size)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["index", "total"])

    found = rows.mapInArrow(add_up, "index long, total double").groupBy("index").agg(F.sum("total").alias("total")).toArrow()
    mean = np.zeros(size)
    mean[found["index"].to_numpy()] = found["total"].to_numpy() / count
    return mean


def descend_sparse(rows: DataFrame, size: int, iterations: int = 1000, step: float = 1e-8) -> tuple[np.ndarray, int, float]:
    """Weights, number of rows and mean squared error of a linear fit by gradient descent from zero, without intercept.

    ``rows`` has ``label`` (double), ``indices`` (array of int below ``size``) and ``values`` (array of double, as long); it is
    read a few times, so it should be stored.  The weights are kept on the driver; tasks return sums per feature.
    """
    rows = rows.select("label", "indices", "values")
    count = rows.count()
    if not count:
        return np.zeros(size), 0, float("nan")

    def predicted_by(weights: np.ndarray):
        return lambda label, row, index, value: np.bincount(row, value * weights[index], len(label))

    with_label = _mean_over_rows(rows, size, lambda label, *_: label, count)
    weights = lanczos_descent(lambda v: _mean_over_rows(rows, size, predicted_by(v), count), with_label, iterations, step)

    def errors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            label, *features = _columns(batch)
            yield pa.RecordBatch.from_arrays([pa.array([((label - predicted_by(weights)(label, *features)) ** 2).sum()])], ["total"])

    return weights, count, rows.mapInArrow(errors, "total double").agg(F.sum("total")).first()[0] / count
