"""Feature covariance and principal component analysis.

Spark ML's ``PCA`` adds one outer product per row. Here each task multiplies the vectors of its distinct texts, weighted
by co-occurrence count, and the per-task matrices are merged in row stripes across the cluster. Only the final matrix,
whose size depends on the model rather than the data, is collected for the eigendecomposition.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from scholarloom.functions.matrices import from_lists, grouped_sums, to_lists
from scholarloom.operators.embedding import Embedder
from scholarloom.operators.feature_blocks import Block, FieldMeans
from scholarloom.operators.partitioning import get_task_count

_FEATURES_PER_STRIPE = 8
_TASKS_PER_CORE = 4
# Variance this small relative to the squared mean is floating-point error caused by summation order.
_ROUNDING_NOISE = 1e-26


@dataclass(frozen=True)
class PrincipalComponents:
    """All principal components as unit rows of ``axes``, in descending order of their ``variances``."""

    axes: np.ndarray
    variances: np.ndarray

    @property
    def exist(self) -> bool:
        """Whether any variance is non-zero. If not, the axes are arbitrary."""
        return bool(self.variances.any())

    @property
    def shares(self) -> np.ndarray:
        return self.variances / (self.variances.sum() or 1)


def covariance(df: DataFrame, embedder: Embedder) -> DataFrame:
    """Return the ``mean`` and sample ``covariances`` of each ``feature``, or no rows for fewer than two input rows."""
    # Each task emits a full matrix, so the task count is based on cluster size rather than the number of input files.
    coalesced = df.coalesce(_TASKS_PER_CORE * get_task_count(df))
    stripes = embedder.map_blocks(
        coalesced,
        [],
        _compute_partition_moments,
        "first int, rows bigint, mean binary, scatter binary",
    )
    return stripes.repartition("first").mapInArrow(
        _merge_moments, "feature int, mean double, covariances array<double>"
    )


def principal_components(df: DataFrame, embedder: Embedder) -> PrincipalComponents:
    """Compute the eigenvectors of the feature covariance, each signed so that its largest loading is positive."""
    num_features = len(embedder.fields) * embedder.width
    cov_table = covariance(df, embedder).toArrow().sort_by("feature")
    cov_matrix = from_lists(cov_table["covariances"], num_features)
    if (
        np.trace(cov_matrix)
        <= _ROUNDING_NOISE * np.square(cov_table["mean"].to_numpy()).sum()
    ):
        return PrincipalComponents(np.eye(num_features), np.zeros(num_features))
    eigenvalues, eigenvectors = np.linalg.eigh(cov_matrix)
    axes = eigenvectors.T[::-1]
    largest_loadings = np.take_along_axis(
        axes, np.abs(axes).argmax(axis=1, keepdims=True), axis=1
    )
    return PrincipalComponents(
        axes * np.sign(largest_loadings), np.maximum(eigenvalues[::-1], 0)
    )


def _compute_partition_moments(blocks: Iterable[Block]) -> Iterator[pa.RecordBatch]:
    """Compute a partition's count, mean and scatter matrix.

    Values are shifted by the first row to avoid catastrophic cancellation.
    """
    shifts, count, total, products = None, 0, 0, 0
    for block in blocks:
        shifts = shifts or [field.vectors[0].copy() for field in block.fields]
        fields = [
            FieldMeans(vectors - shift, text_ids)
            for (vectors, text_ids), shift in zip(block.fields, shifts)
        ]
        count += len(block.rows)
        total += np.concatenate(
            [np.bincount(text_ids) @ vectors for vectors, text_ids in fields]
        )
        products += _sum_outer_products(fields)
    if count:
        mean = np.concatenate(shifts) + total / count
        scatter = products - np.outer(total, total / count)
        stripe_starts = range(0, len(mean), _FEATURES_PER_STRIPE)
        yield pa.record_batch(
            {
                "first": pa.array(stripe_starts, pa.int32()),
                "rows": [count] * len(stripe_starts),
                "mean": [mean.tobytes()] * len(stripe_starts),
                "scatter": [
                    scatter[start : start + _FEATURES_PER_STRIPE].tobytes()
                    for start in stripe_starts
                ],
            }
        )


def _sum_outer_products(fields: list[FieldMeans]) -> np.ndarray:
    """Sum the outer product of each row's feature vector with itself, one pair of fields at a time."""
    width = fields[0].vectors.shape[1]
    products = np.empty((len(fields), width, len(fields), width))
    by_cardinality = sorted(enumerate(fields), key=lambda item: len(item[1].vectors))
    for (i, smaller), (j, larger) in combinations_with_replacement(by_cardinality, 2):
        sums_by_text = grouped_sums(
            larger.vectors,
            larger.text_of_row,
            smaller.text_of_row,
            len(smaller.vectors),
        )
        product = smaller.vectors.T @ sums_by_text
        products[i, :, j], products[j, :, i] = product, product.T
    return products.reshape(len(fields) * width, -1)


def _merge_moments(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge per-partition stripes using the pairwise update of Chan, Golub and LeVeque (1979)."""
    merged = {}
    for stripe in (row for batch in batches for row in batch.to_pylist()):
        start = stripe["first"]
        mean = np.frombuffer(stripe["mean"])
        count, running_mean, scatter = merged.get(start, (0, mean, 0))
        delta = mean - running_mean
        weight = stripe["rows"] / (count + stripe["rows"])
        between = np.outer(delta[start : start + _FEATURES_PER_STRIPE], delta) * (
            count * weight
        )
        within = np.frombuffer(stripe["scatter"]).reshape(between.shape)
        merged[start] = (
            count + stripe["rows"],
            running_mean + delta * weight,
            scatter + within + between,
        )
    for start, (count, running_mean, scatter) in merged.items():
        if count > 1:
            features = np.arange(start, start + len(scatter), dtype=np.int32)
            covariances = to_lists(scatter / (count - 1))
            yield pa.record_batch(
                {
                    "feature": features,
                    "mean": running_mean[features],
                    "covariances": covariances,
                }
            )
