"""Schema definitions for the plant's tables."""

from __future__ import annotations

_UNITS = (1, 2, 3, 4)

# Sensors common to all stations, mapped from raw sensor name to cycle table column prefix.
STANDARD_SENSORS = {
    **{f"Q_VFD{unit}_Temperature": f"vfd{unit}_temperature" for unit in _UNITS},
    **{f"M_Conv{unit}_Speed_mmps": f"conv{unit}_speed" for unit in _UNITS},
    **{
        f"I_R0{unit}_Gripper_{signal}": f"gripper{unit}_{signal.lower()}"
        for unit in _UNITS
        for signal in ("Pot", "Load")
    },
    **{
        f"M_R01_{axis}JointAngle_Degree": f"joint{unit}_angle"
        for unit, axis in zip(_UNITS, "SLUR")
    },
    "Q_Cell_CycleCount": "cycle_count",
}
# Aggregates stored for each sensor per cycle.
ROLLUP_STATISTICS = ("mean", "std", "max")
# Statistics derived from multiple sensors within a single reading.
EQUIPMENT_STATISTICS = (
    "avg_vfd_temperature",
    "vfd_temperature_variance",
    "total_gripper_load",
    "gripper_load_imbalance",
)
CYCLE_MEASURES = (
    *(
        f"{prefix}_{statistic}"
        for prefix in STANDARD_SENSORS.values()
        for statistic in ROLLUP_STATISTICS
    ),
    *(f"{name}_mean" for name in EQUIPMENT_STATISTICS),
    "cnc_param_mean",
    "tool_wear",
    "vibration_level",
    "peak_operation_force",
)

SCHEMAS = {
    "telemetry_readings": (
        "reading_id bigint, station_id bigint, reading_time string, received_at timestamp_ntz, "
        "sensor_values map<string,string>, images array<string>"
    ),
    "telemetry_files": (
        "file_id bigint, station_id bigint, file_path string, received_at timestamp_ntz, json_text string"
    ),
    "cnc_sheet_rows": "row_id bigint, station_id bigint, sheet_no int, sheet_name string, cells array<string>",
    "milling_manifest": "entry_id bigint, filename string, wear double",
    "milling_samples": (
        "sample_id bigint, filename string, time_ms bigint, "
        "vibration_x double, vibration_y double, force_z double, temperature double"
    ),
    "milling_files": "filename string, csv_text string",
    "cycle_history": (
        "cycle_id bigint, station_id bigint, is_synthetic boolean, started_at timestamp_ntz, "
        + "".join(f"{measure} double, " for measure in CYCLE_MEASURES)
        + "anomaly_label int, waste_label double, urgency_label string"
    ),
    "label_reviews": (
        "review_id bigint, batch_id bigint, cycle_id bigint, reviewed_at timestamp_ntz, "
        "is_anomaly string, remark string"
    ),
    "detector_models": (
        "model_id bigint, trained_at timestamp_ntz, threshold double, feature_columns array<string>"
    ),
    "detector_scores": "score_id bigint, model_id bigint, split_name string, true_label int, score double",
}
