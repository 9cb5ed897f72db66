"""Column names, feature order and default parameters shared by all jobs."""

from __future__ import annotations

# Required station CSV columns, in the order errors report them.
REQUIRED_COLUMNS = [
    "time", "raw_value", "value_no_err", "man_remove", "ffill", "stamp",
    "outbound", "frozen", "outlier", "depth_s", "level",
]
# Header alias accepted for value_no_err.
COLUMN_ALIASES = {"value_no_errors": "value_no_err"}
OPTIONAL_FLAG = "frozen_high"

MEASUREMENTS = ["raw_value", "value_no_err", "depth_s", "level"]
MODEL_FLAGS = ["man_remove", "ffill", "stamp", "outbound", "frozen", "outlier"]
ALL_FLAGS = MODEL_FLAGS + [OPTIONAL_FLAG]

# Combined readings table, in stored column order.
READINGS_COLUMNS = ["station_id", "time"] + MEASUREMENTS + ALL_FLAGS
READINGS_DDL = (
    "station_id string, time timestamp, raw_value double, value_no_err double, "
    "depth_s double, level double, man_remove int, ffill int, stamp int, "
    "outbound int, frozen int, outlier int, frozen_high int"
)

LAGS = [1, 3, 6]
LAG_COLUMNS = [f"level_lag_{k}" for k in LAGS]
DIFF_COLUMNS = [f"level_diff_{k}" for k in LAGS]
ROLLING_COLUMNS = ["level_roll_mean_3", "level_roll_mean_6", "level_roll_max_6", "level_roll_std_3"]
CALENDAR_COLUMNS = ["hour", "day_of_week"]

# The 19 model features, in model order.
FEATURE_COLUMNS = (
    ["level_signal"] + LAG_COLUMNS + DIFF_COLUMNS + ROLLING_COLUMNS + MODEL_FLAGS + CALENDAR_COLUMNS
)

# Defaults of the training and scoring jobs.
MAIN_SIGNAL = "level"
STEP_MINUTES = 5
HORIZON_STEPS = 6
HAZARD_PERCENTILE = 0.90
SPLIT_CUTS = (0.70, 0.85)
DECISION_THRESHOLD = 0.5
RISK_BAND_EDGES = (0.35, 0.65)
SEED = 42
SCORING_LOOKBACK_HOURS = 6
DRIFT_LOOKBACK_HOURS = 24
COOLDOWN_MINUTES = 5
MODEL_VERSION = "phase1_v1"
MODEL_PHASE = "hardware_level_only"
SENSOR_TYPE = "Ultrasonic"
DRIFT_RATIO_RANGE = (0.5, 2.0)
ERROR_CODE = -9999.0  # sent by live sensors instead of a value
PROFILE_PROBABILITIES = [0.01, 0.10, 0.50, 0.90, 0.99]
