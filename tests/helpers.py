"""Assertion helpers and brute-force reference implementations of the library's distributed computations."""

import json
import math
from contextlib import contextmanager
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd

from cyclelens.sources.schemas import CYCLE_MEASURES

MEASURES = list(CYCLE_MEASURES)


@contextmanager
def paths_for_large_data(spark):
    """Force the large-data code paths by disabling broadcasts and treating every key as skewed."""
    settings = {
        "spark.cyclelens.maxBroadcastBytes": "0",
        "spark.cyclelens.heavyKeyRows": "0",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name in settings:
            spark.conf.unset(name)


def _is_close(actual, expected):
    if isinstance(actual, (list, tuple)) and isinstance(expected, (list, tuple)):
        return len(actual) == len(expected) and all(map(_is_close, actual, expected))
    if isinstance(actual, float) and expected is not None:
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return actual == expected


def _sort_rows(rows):
    def sort_key(row):
        exact_values = [
            str(value)
            for value in row
            if value is not None and not isinstance(value, (float, list))
        ]
        return exact_values, [
            round(value, 6) for value in row if isinstance(value, float)
        ]

    return sorted(map(tuple, rows), key=sort_key)


def assert_same_rows(actual, expected):
    """Assert that the rows match in any order, comparing floats with a tolerance of 1e-9."""
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(_sort_rows(actual), _sort_rows(expected)):
        assert _is_close(actual_row, expected_row), f"{actual_row} != {expected_row}"


def assert_matches_sql(df, sql, data_dir):
    """Assert that the DataFrame's columns and rows match a DuckDB query over the same tables."""
    with duckdb.connect() as conn:
        for path in Path(data_dir).glob("*.parquet"):
            conn.sql(
                f"CREATE VIEW {path.stem} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
            )
        expected = conn.sql(sql)
        assert df.columns == expected.columns
        assert_same_rows(df.collect(), expected.fetchall())


def physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def report(output_dir, section):
    """Read one section of a job's report as a list of dicts."""
    part_files = sorted(
        (Path(output_dir) / "report" / f"{section}.json").glob("part-*")
    )
    return [
        json.loads(line)
        for part_file in part_files
        for line in part_file.read_bytes().splitlines()
    ]


def to_pandas_by_cycle(df):
    return df.toPandas().set_index("cycle_id").sort_index()


def history(data_dir):
    cycles = pd.read_parquet(f"{data_dir}/cycle_history.parquet")
    return cycles.replace([np.inf, -np.inf], np.nan).set_index("cycle_id").sort_index()


def inspected(cycles):
    return cycles[cycles.anomaly_label.isin([0, 1])]


def standard_scale_pandas(pdf):
    imputed = pdf.fillna(pdf.mean()).fillna(0)
    return (
        (imputed - imputed.mean()) / imputed.std(ddof=0).where(pdf.nunique() > 1)
    ).fillna(0)


def robust_scale_pandas(pdf):
    medians = pdf.dropna(axis=1, how="all").median().reindex(pdf.columns, fill_value=0)
    imputed = pdf.fillna(medians)
    return (imputed - medians) / (
        imputed.quantile(0.75) - imputed.quantile(0.25)
    ).replace(0, 1)


def distance_matrix(points):
    """Return pairwise Euclidean distances, with infinity on the diagonal."""
    points = np.asarray(points)
    distances = np.array([np.linalg.norm(points - point, axis=1) for point in points])
    np.fill_diagonal(distances, np.inf)
    return distances


def roc_area(labels, scores):
    labels = np.asarray(labels)
    scores = np.asarray(scores)
    differences = scores[labels == 1][:, None] - scores[labels == 0]
    return (np.sign(differences).mean() + 1) / 2


def f1_score(labels, predictions):
    return (
        2
        * (np.asarray(labels) * np.asarray(predictions)).sum()
        / max(np.sum(labels) + np.sum(predictions), 1)
    )


def r_squared(targets, predictions):
    return (
        1
        - ((targets - predictions) ** 2).sum() / ((targets - targets.mean()) ** 2).sum()
    )


def assert_share_per_class(pdf, label_col, split_name, fraction):
    for _, rows in pdf.groupby(label_col):
        assert abs((rows.split_name == split_name).sum() - fraction * len(rows)) <= 0.5
