"""Test that rollups of pre-parsed readings match rollups of raw readings."""

from cyclelens.operators.rollups import ParsedReadings, rollup_cycles
from cyclelens.sources.schemas import STANDARD_SENSORS
from cyclelens.sources.tables import literal_table
from tests.helpers import physical_plan


def test_parsed_rollup_matches_raw_rollup_and_skips_name_lookup_for_standard_sensors(
    spark,
):
    # Synthetic test readings.
    payloads = [
        {
            "Q_VFD1_Temperature": "70.5",
            "Q_VFD9_Temperature": "3",
            "M_Conv1_Speed_mmps": "off",
        },
        {
            "Q_VFD9_Temperature": "5",
            "Q_VFD1_Temperature": " 71.5 ",
            "M_R01_SJointAngle_Degree": "12",
        },
        {"Q_VFD1_Temperature": None},
        None,
    ]
    rows = [
        (i, 1, f"2024-01-01T00:0{i // 3}:1{i}", values)
        for i, values in enumerate(payloads)
    ]
    schema = "reading_id bigint, station_id bigint, reading_time string, sensor_values map<string, string>"
    readings = literal_table(spark, rows, schema)
    parsed = ParsedReadings.of(readings)
    sensors = parsed.sensors()
    assert list(sensors) == ["Q_VFD1_Temperature", "Q_VFD9_Temperature"]
    assert sorted(parsed.rollup(sensors).collect()) == sorted(
        rollup_cycles(readings, sensors).collect()
    )
    assert "array_position" not in physical_plan(
        ParsedReadings.of(readings, STANDARD_SENSORS).rollup(STANDARD_SENSORS)
    )
