"""Large-table scans shared by the detectors of all cross-validation folds.

Each fold has its own scaling parameters and isolation forest. With one pipeline per fold, Spark would rescan every row
and serialize it to Python twice as an array. Here each row is transferred once, and every fold computes its features
in the Python worker.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from cyclelens.functions.sql_text import quoted
from cyclelens.session import register_module_by_value

_Model = Callable[[np.ndarray], np.ndarray]


def select_fold_inputs(
    rows: DataFrame, passthrough: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Select the ``passthrough`` expressions, then ``columns`` as doubles named ``_0``, ``_1``, ... for ``Fold``."""
    return rows.selectExpr(
        *passthrough,
        *(f"double({quoted(name)}) as _{i}" for i, name in enumerate(columns)),
    )


@dataclass(frozen=True)
class Fold:
    """Feature preprocessing for the detector that holds out ``fold_no``. If it is None, no rows are held out."""

    fold_no: int | None
    centres: Sequence[float]
    scales: Sequence[float]
    isolation: _Model

    def known_rows(self, rows: pa.RecordBatch) -> pa.RecordBatch:
        """Return this detector's training rows."""
        return (
            rows
            if self.fold_no is None
            else rows.filter(pc.not_equal(rows["fold_no"], self.fold_no))
        )

    def features(self, rows: pa.RecordBatch) -> np.ndarray:
        """Return each row's imputed, scaled features followed by its isolation score, as in the detector pipeline."""
        matrix = np.empty((len(self.centres) + 1, len(rows)))
        for i, (centre, scale) in enumerate(zip(self.centres, self.scales)):
            matrix[i] = (
                pc.divide(pc.subtract(rows[f"_{i}"], centre), scale)
                .fill_null(0.0)
                .to_numpy()
            )
        matrix[-1] = self.isolation(matrix[:-1].T)
        return matrix.T


def score_out_of_fold(
    rows: DataFrame,
    passthrough: Sequence[str],
    columns: Sequence[str],
    forests: Mapping[int, tuple[Fold, _Model]],
) -> DataFrame:
    """Return each row's ``passthrough`` columns with its out-of-fold ``iso_score`` and ``probability``."""

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for fold_no, (fold, predict_proba) in forests.items():
                if len(held_out := batch.filter(pc.equal(batch["fold_no"], fold_no))):
                    features = fold.features(held_out)
                    scores = {
                        "iso_score": features[:, -1],
                        "probability": predict_proba(features),
                    }
                    yield pa.record_batch(
                        {name: held_out[name] for name in passthrough} | scores
                    )

    schema = f"{rows.select(*passthrough).schema.toDDL()}, iso_score double, probability double"
    return select_fold_inputs(rows, passthrough, columns).mapInArrow(
        score_batches, schema
    )


register_module_by_value(__name__)
