"""A fitted model: word vectors, three principal axes and cluster centres."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from scholarloom.operators.embedding import Projection, load_embedder
from scholarloom.operators.kmeans import Centres
from scholarloom.sources.local import create_local_dataframe
from scholarloom.sources.schemas import AXES, INPUT_SCHEMAS, TEXT_FIELDS


@dataclass(frozen=True)
class ClusterModel:
    project: Projection
    centres: Centres

    @classmethod
    def from_tables(
        cls,
        vectors: DataFrame,
        axes: DataFrame,
        centres: DataFrame,
        fields: Sequence[str] = TEXT_FIELDS,
    ) -> Self:
        """Load a model from its three tables. Raises ``ValueError`` if their dimensions are inconsistent."""
        loadings = [
            row.loadings
            for row in sorted(axes.select("axis_id", "loadings").take(len(AXES) + 1))
        ]
        lengths = {len(axis) for axis in loadings}
        if (
            len(loadings) != len(AXES)
            or len(lengths) != 1
            or min(lengths) % len(fields)
        ):
            raise ValueError(
                f"expected {len(AXES)} axes with equally many loadings for each of {len(fields)} fields"
            )
        embedder = load_embedder(vectors, fields, width=min(lengths) // len(fields))
        return cls(embedder.projection(np.array(loadings)), Centres.from_table(centres))

    def score(self, rows: DataFrame, keep_columns: Sequence[str]) -> DataFrame:
        """Return ``keep_columns`` with each row's projected point and assigned cluster. Text fields must not be null."""
        return self.centres.assign(self.project(rows, keep_columns))


def axes_to_dataframe(spark: SparkSession, axes: np.ndarray) -> DataFrame:
    return create_local_dataframe(
        spark, INPUT_SCHEMAS["saved_axes"], list(range(len(axes))), axes.tolist()
    )
