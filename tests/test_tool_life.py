"""Tests for tool life spans and remaining life, using worked examples, a Kaplan-Meier reference and held-out tools."""

import numpy as np
import pandas as pd

from cyclelens.operators import survival
from cyclelens.operators.tools import (
    ToolHistory,
    backtest_errors,
    backtest_remaining_life,
    tool_life_spans,
)
from cyclelens.plans.maintenance import estimate_tool_life
from cyclelens.sources.tables import literal_table
from tests.helpers import assert_same_rows, history


def make_cycles(spark, wear_by_station):
    rows = [
        (station_id, wear)
        for station_id, readings in wear_by_station.items()
        for wear in readings
    ]
    schema = "cycle_id bigint, station_id bigint, tool_wear double"
    df = literal_table(
        spark, [(cycle_id, *row) for cycle_id, row in enumerate(rows)], schema
    )
    return df.selectExpr(
        "*", "tool_wear = 999 as is_synthetic", "tool_wear / 100 as waste_label"
    )


def collect_remaining_life(cycles_df):
    tool_history = ToolHistory.of(cycles_df)
    return tool_history.remaining_life(tool_history.survival_curves()).collect()


WEAR_BY_STATION = {
    1: [10, 20, 20, None, 40, 5, 999, 20],
    2: [None, 15, 25, 30],
    3: [None],
    4: [20, 60, 1],
    5: [50, 70],
}


def test_tool_life_spans_match_worked_example(spark):
    spans = (
        tool_life_spans(make_cycles(spark, WEAR_BY_STATION))
        .where("station_id <= 3")
        .drop("mean_waste")
        .collect()
    )
    expected = [(1, 1, 0, 4, 5, 40.0, 0.225, True), (1, 2, 5, 7, 2, 20.0, 0.125, False)]
    assert_same_rows(
        spans,
        [
            *expected,
            (2, 1, 8, 11, 4, 30.0, 0.7 / 3, False),
            (3, 1, 12, 12, 1, None, None, False),
        ],
    )


def test_remaining_life_matches_worked_example(spark):
    # From wear 20, two tools were replaced after 1 and 3 cycles, and two are censored (still in use) after 0 and 1.
    # The expected remaining life is 1 + 2/3 + 2/3.
    expected = [
        (1, 2, 20.0, 4, 7 / 3, 1, 3.0),
        (2, 4, 30.0, 3, 0.0, 0, 0.0),
        (3, 1, None, 0, None, 0, None),
        (4, 1, 1.0, 1, 0.0, 0, 0.0),
        (5, 2, 70.0, 1, 0.0, 0, 0.0),
    ]
    assert_same_rows(
        collect_remaining_life(make_cycles(spark, WEAR_BY_STATION)), expected
    )


def test_survival_curves_match_kaplan_meier_reference(spark, as_if_huge, monkeypatch):
    monkeypatch.setattr(survival, "_LEVELS_PER_BLOCK", 3)
    rng = np.random.default_rng(5)

    def simulate_wear(n_steps):
        return np.cumsum([rng.integers(3), *rng.integers(0, 5, n_steps), 3])

    tools_by_station = {
        i: [
            simulate_wear(rng.integers(12))
            for _ in range(40 if i == 0 else rng.integers(1, 4))
        ]
        for i in range(30)
    }
    wear_by_station = {
        station_id: np.concatenate(tools).tolist()
        for station_id, tools in tools_by_station.items()
    }
    expected = []
    all_tools = [
        (wear, wear is tools[-1])
        for tools in tools_by_station.values()
        for wear in tools
    ]
    for wear_level in {tools[-1][-1] for tools in tools_by_station.values()}:
        comparable_tools = [
            (wear, is_last)
            for wear, is_last in all_tools
            if wear[0] <= wear_level <= wear[-1]
        ]
        lifetimes, censored = np.array(
            [
                ((wear >= wear_level).sum() - 1, is_last)
                for wear, is_last in comparable_tools
            ]
        ).T
        survival_prob = 1.0
        for lifetime in np.unique(lifetimes):
            survival_prob *= (
                1
                - ((lifetimes == lifetime) & (censored == 0)).sum()
                / (lifetimes >= lifetime).sum()
            )
            expected.append(
                (
                    float(wear_level),
                    lifetime,
                    (lifetimes >= lifetime).sum(),
                    survival_prob,
                )
            )
    curves_df = ToolHistory.of(make_cycles(spark, wear_by_station)).survival_curves()
    assert_same_rows(
        curves_df.select("current_wear", "lifetime", "at_risk", "survival").collect(),
        expected,
    )


def test_estimate_beats_mean_life_baseline_on_held_out_tools(
    spark, medium_dir, tmp_path
):
    cycles = history(medium_dir).query("is_synthetic != True").reset_index()
    wear_resets = cycles.tool_wear < cycles.groupby("station_id").tool_wear.transform(
        lambda wear: wear.ffill().shift()
    )
    cycles["tool_no"] = wear_resets.groupby(cycles.station_id).cumsum()
    replaced_tool_cycles = cycles[
        cycles.tool_no < cycles.groupby("station_id").tool_no.transform("max")
    ]
    tools = [
        group for _, group in replaced_tool_cycles.groupby(["station_id", "tool_no"])
    ]
    # Hold out every third tool and add truncated copies of its history, each as the only tool of a new station.
    cutoffs = [
        (tool, len(tool) * fifths // 5)
        for tool in tools[::3]
        for fifths in (1, 2, 3, 4)
    ]
    truncated_tools = [
        tool[:cutoff].assign(station_id=-1 - i)
        for i, (tool, cutoff) in enumerate(cutoffs)
    ]
    input_pdf = pd.concat(
        [cycles.drop(pd.concat(tools[::3]).index), *truncated_tools], ignore_index=True
    )
    input_pdf.assign(cycle_id=input_pdf.index)[
        ["cycle_id", "station_id", "tool_wear"]
    ].to_parquet(tmp_path / "cycles.parquet")

    estimates = estimate_tool_life(
        spark, str(tmp_path / "cycles.parquet"), str(tmp_path)
    ).toPandas()
    estimates = estimates.query("station_id < 0").dropna()
    true_remaining = [
        len(cutoffs[-1 - station_id][0]) for station_id in estimates.station_id
    ] - estimates.cycles_run
    mean_life = np.mean([len(tool) for i, tool in enumerate(tools) if i % 3])
    baseline = (mean_life - estimates.cycles_run).clip(lower=0)
    errors = (estimates.cycles_left - true_remaining).abs().mean(), (
        baseline - true_remaining
    ).abs().mean()
    assert len(estimates) >= 12 and errors[0] < errors[1], errors
    assert pd.read_parquet(tmp_path / "survival_curves").survival.between(0, 1).all()


def test_backtest_does_not_leak_future_cycles(spark):
    # By cycle 8, two tools have been replaced, after 4 and 2 cycles. Station 3's long-lived tool is past the cutoff.
    wear_by_station = {
        1: [10, 20, 30, 40, 5],
        2: [20, 50, 10, 20, 30, 40, 50, 60, 1],
        3: [20] * 30 + [1],
    }
    backtest_df = backtest_remaining_life(make_cycles(spark, wear_by_station), 8)
    assert_same_rows(
        backtest_df.collect(),
        [(1, 1, 5.0, 0.0, 2.0, 0, False), (2, 2, 20.0, 1.0, 1.0, 4, True)],
    )


def test_backtest_evaluates_only_replaced_tools_with_both_estimates(spark):
    rows = [
        (5.0, 2.0, 4, True),
        (7.0, 4.0, 10, True),
        (1.0, 1.0, 99, False),
        (None, 1.0, 99, True),
    ]
    schema = (
        "cycles_left double, by_mean_life double, cycles_since bigint, replaced boolean"
    )
    errors = backtest_errors(literal_table(spark, rows, schema)).collect()
    assert_same_rows(
        errors, [("cycles_left", 2, 2.0, -1.0), ("by_mean_life", 2, 4.0, -4.0)]
    )
