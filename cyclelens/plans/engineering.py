"""Jobs that build the feature table from the cycle table, and the labelled table from the feature table."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cyclelens.functions.draws import DEFAULT_SEED
from cyclelens.ml.clustering import equipment_clusters, with_operating_regimes
from cyclelens.ml.components import PrincipalComponents
from cyclelens.ml.neighbour_information import neighbour_information
from cyclelens.ml.outliers import ANOMALY_SEVERITY, add_anomaly_labels
from cyclelens.ml.scaling import Moments
from cyclelens.ml.selection import mutual_information, rank_features
from cyclelens.operators.columns import (
    LABEL_FAMILIES,
    require_columns,
    find_numeric_columns,
    sensor_columns,
)
from cyclelens.operators.features import add_formula_features
from cyclelens.operators.indicators import with_indicators
from cyclelens.operators.labels import (
    FLAG_LABELS,
    LABEL_BINS,
    add_rule_based_labels,
    with_missing_label_columns,
)
from cyclelens.operators.profiling import column_families, infer_column_kinds
from cyclelens.operators.reports import (
    MATERIAL_WASTE,
    class_distribution,
    flag_rates,
    production_overview,
)
from cyclelens.session import run_concurrently
from cyclelens.sources.cycle_tables import read_cycles
from cyclelens.sources.storage import write_text
from cyclelens.sources.tables import store, write_report

# Columns matching these keywords are derived outcomes rather than measurements, so they are excluded from PCA.
_LEAKAGE_KEYWORDS = (
    "anomaly",
    "risk",
    "severity",
    "category",
    "flag",
    "predicted",
    "efficiency",
    "stability",
)
_FINAL_SCORES = ("waste_prediction_score", "optimization_potential")
_MIN_PCA_INPUTS = 6
_REGIME_NAMES = ("optimal", "high_waste", "inefficient", "normal")


def add_all_features(
    cycles: DataFrame, seed: int = DEFAULT_SEED, normalize: bool = False
) -> DataFrame:
    """Add indicators, formula features, five principal components and an equipment cluster to each cycle."""
    features = store(add_formula_features(cycles, normalize))
    pca_cols = find_numeric_columns(features, none_of=_LEAKAGE_KEYWORDS + _FINAL_SCORES)
    if len(pca_cols) < _MIN_PCA_INPUTS:
        return equipment_clusters(features, seed=seed)
    moments = Moments.of(
        features, list(dict.fromkeys([*pca_cols, *sensor_columns(features)]))
    )
    pca_model, clustered = run_concurrently(
        cycles.sparkSession,
        partial(PrincipalComponents.fit, features, pca_cols, moments=moments),
        partial(equipment_clusters, features, seed=seed, moments=moments),
    )
    return pca_model.transform(clustered)


def add_all_labels(cycles: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    """Add all seven label families. Labels with missing input columns are set to null, with a warning."""
    labelled = add_anomaly_labels(
        with_operating_regimes(add_rule_based_labels(cycles), seed=seed), seed=seed
    )
    return with_missing_label_columns(labelled.drop("iso_score"))


def write_feature_list(selected: DataFrame, path: str) -> None:
    """Write the names of the selected features, one per line, in column order."""
    names = (
        row.measure
        for row in selected.filter("list_no is not null").orderBy("list_no").collect()
    )
    write_text(selected.sparkSession, path, "".join(f"{name}\n" for name in names))


def _rank_and_write_features(
    table: DataFrame,
    candidates: Sequence[str],
    output: str,
    neighbours: bool,
    seed: int,
    **choice,
) -> DataFrame:
    estimator = (
        partial(neighbour_information, seed=seed) if neighbours else mutual_information
    )
    ranked = rank_features(
        table, sorted(candidates, key=table.columns.index), estimate=estimator, **choice
    )
    write_feature_list(ranked, f"{output}/selected_features.txt")
    return ranked


def choose_features(
    spark: SparkSession,
    cycles: str,
    output: str,
    target: str = MATERIAL_WASTE,
    exclude: Sequence[str] = (),
    count: int = 20,
    neighbours: bool = True,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Rank a table's numeric columns by mutual information with ``target``, which is a column or an indicator.

    Use ``exclude`` for columns that the target was derived from. ``neighbours`` selects the nearest-neighbour
    estimator; otherwise the faster quantile binning estimator is used. Writes the top feature names to
    ``selected_features.txt`` and the ranking to the ``report``. Returns the ranking.
    """
    table = read_cycles(spark, cycles)
    with_target = table if target in table.columns else with_indicators(table)
    require_columns(with_target, target)
    selection_kwargs = {"target": target, "exclude": exclude, "count": count}
    ranked = _rank_and_write_features(
        with_target,
        find_numeric_columns(table),
        output,
        neighbours,
        seed,
        **selection_kwargs,
    )
    write_report({"information": ranked}, f"{output}/report")
    return ranked


def engineer_features(
    spark: SparkSession,
    cycles: str,
    output: str,
    target: str = MATERIAL_WASTE,
    seed: int = DEFAULT_SEED,
    normalize: bool = False,
    exclude: Sequence[str] = (),
    neighbours: bool = False,
) -> DataFrame:
    """Write the ``features`` table and a ``report``, and select features by mutual information with ``target``.

    Selected names go to ``selected_features.txt``. If the target is missing, the first numeric column is used instead.
    See ``choose_features`` for ``exclude`` and ``neighbours``.
    ``normalize`` scales wear in the waste score, which otherwise often exceeds 1. Returns the feature table.
    """
    features = store(
        add_all_features(read_cycles(spark, cycles), seed, normalize),
        f"{output}/features",
    )
    candidates = sorted(find_numeric_columns(features), key=features.columns.index)
    target = target if target in features.columns else candidates[0]
    families = column_families(features).filter("role = 'feature'").groupBy("family")
    sections = {
        "families": families.agg(F.count("*").alias("features")),
        "completeness": production_overview(features),
    }
    run_concurrently(
        spark,
        partial(
            _rank_and_write_features,
            features,
            candidates,
            output,
            neighbours,
            seed,
            target=target,
            exclude=exclude,
        ),
        partial(write_report, sections, f"{output}/report"),
    )
    return features


def define_labels(
    spark: SparkSession, cycles: str, output: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Label a cycle or feature table, write it to ``labelled`` along with a ``report``, and return it."""
    labelled = store(
        add_all_labels(read_cycles(spark, cycles), seed), f"{output}/labelled"
    )
    classes = {name: bins.labels for name, bins in LABEL_BINS.items()}
    classes |= {
        "anomaly_severity": ANOMALY_SEVERITY.labels,
        "operational_regime_name": _REGIME_NAMES,
    }
    labels = labelled.select(
        *(name for family in LABEL_FAMILIES.values() for name in family)
    )
    label_kinds = (
        column_families(labels)
        .filter("role = 'label'")
        .join(infer_column_kinds(labels), "column_name")
    )
    sections = {
        "classes": class_distribution(
            labelled, {name: (F.col(name), names) for name, names in classes.items()}
        ),
        "flags": flag_rates(labelled, FLAG_LABELS),
        "families": label_kinds.groupBy("family", "kind").agg(
            F.count("*").alias("labels")
        ),
    }
    write_report(sections, f"{output}/report")
    return labelled


def engineer_and_label(
    spark: SparkSession,
    cycles: str,
    output: str,
    normalize: bool = True,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Write features under ``engineering`` and their labels under ``labelling``, and return the labelled table.

    With wear normalized in the waste score, most cycles get a waste severity and an optimization class.
    """
    engineer_features(
        spark, cycles, f"{output}/engineering", seed=seed, normalize=normalize
    )
    return define_labels(
        spark, f"{output}/engineering/features", f"{output}/labelling", seed
    )


def extract_components(
    spark: SparkSession, cycles: str, output: str, count: int = 5
) -> DataFrame:
    """Write each cycle's principal ``components`` and an explained variance ``report``; return the components."""
    table = read_cycles(spark, cycles)
    pca_model = PrincipalComponents.fit(
        table, find_numeric_columns(table, none_of=_LEAKAGE_KEYWORDS), count
    )
    write_report({"variance": pca_model.variance_report(spark)}, f"{output}/report")
    return store(
        pca_model.transform(table).select("cycle_id", *pca_model.names),
        f"{output}/components",
    )
