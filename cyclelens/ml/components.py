"""Principal component analysis (PCA) of standardized features."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cyclelens.functions.matrices import to_matrix
from cyclelens.ml.scaling import Moments, Scaler
from cyclelens.session import register_module_by_value
from cyclelens.sources.tables import literal_table

# Components below this explained variance ratio are treated as numerical noise.
_MIN_VARIANCE_RATIO = 1e-12


def _partial_products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compute a partition's Gram matrix and emit one row per upper-triangular entry."""
    gram = sum(
        points.T @ points
        for points in (to_matrix(batch[0]) for batch in batches if len(batch))
    )
    if isinstance(gram, np.ndarray):
        row, column = np.triu_indices(len(gram))
        yield pa.record_batch(
            {"row": row, "column": column, "product": gram[row, column]}
        )


@dataclass(frozen=True)
class PrincipalComponents:
    """A fitted PCA model.

    ``axes`` holds one unit-length principal axis per column, in descending order of variance. ``variance_shares``
    holds their explained variance ratios.
    """

    scaler: Scaler
    axes: np.ndarray
    variance_shares: list[float]

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        columns: Sequence[str],
        count: int = 5,
        moments: Moments | None = None,
    ) -> PrincipalComponents:
        """Fit an exact PCA in two scans, or one if ``moments`` is given. Each axis's largest loading is positive."""
        scaler = (moments or Moments.of(df, columns)).only(columns).scaler
        count = min(count, len(columns))
        partial_sums = df.select(scaler.scaled().alias("features")).mapInArrow(
            _partial_products, "row bigint, column bigint, product double"
        )
        entries = (
            partial_sums.groupBy("row", "column")
            .agg(F.sum("product").alias("product"))
            .toArrow()
        )
        scatter = np.zeros((len(columns), len(columns)))
        scatter[entries["row"].to_numpy(), entries["column"].to_numpy()] = entries[
            "product"
        ].to_numpy()

        eigenvalues, axes = np.linalg.eigh(scatter, UPLO="U")
        variance_ratios = eigenvalues[::-1][:count] / (np.trace(scatter) or 1.0)
        axes = axes[:, ::-1][:, :count]
        signs = np.sign(axes[np.abs(axes).argmax(axis=0), np.arange(count)])
        has_variance = variance_ratios > _MIN_VARIANCE_RATIO
        return cls(
            scaler,
            axes * signs * has_variance,
            np.where(has_variance, variance_ratios, 0.0).tolist(),
        )

    @property
    def names(self) -> list[str]:
        """The names of the component columns."""
        return [f"pca_component_{i}" for i in range(1, len(self.variance_shares) + 1)]

    def transform(self, df: DataFrame) -> DataFrame:
        """Project each row onto the principal axes, adding one column per component."""
        axes = self.axes

        @F.arrow_udf("array<double>")
        def project(vectors: pa.Array) -> pa.Array:
            projections = to_matrix(vectors) @ axes
            offsets = np.arange(len(projections) + 1, dtype=np.int32) * axes.shape[1]
            return pa.ListArray.from_arrays(offsets, projections.ravel())

        components = {
            name: F.get("_projections", i) for i, name in enumerate(self.names)
        }
        projected = df.withColumn("_projections", project(self.scaler.scaled()))
        return projected.withColumns(components).drop("_projections")

    def variance_report(self, spark: SparkSession) -> DataFrame:
        """Return the explained variance ratio of each component."""
        return literal_table(
            spark,
            zip(self.names, self.variance_shares),
            "component string, variance_share double",
        )


register_module_by_value(__name__)
