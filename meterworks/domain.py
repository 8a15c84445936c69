"""Shared constants and defaults for single-phase domestic metering."""

# Quantities measured directly by the sensor, and those derived from them.
SENSOR_MEASURES = ("voltage", "current_a", "power_factor", "frequency")
DERIVED_MEASURES = ("active_power", "energy")
MEASURES = SENSOR_MEASURES + DERIVED_MEASURES
READING_COLUMNS = ("device_id", "ts", *MEASURES)

# Physically plausible ranges (inclusive). Units: V, A, ratio, Hz, W, kWh per reading.
VALID_RANGES = {
    "voltage": (180.0, 270.0),
    "current_a": (0.0, 40.0),
    "power_factor": (0.3, 1.0),
    "frequency": (47.0, 53.0),
    "active_power": (0.0, 10_000.0),
    "energy": (0.0, 10.0),
}

# Sensor precision in decimal places.
DECIMALS = {
    "voltage": 2,
    "current_a": 3,
    "power_factor": 3,
    "frequency": 3,
    "active_power": 2,
    "energy": 5,
}

# Maps column names to the field names used in CSV headers and JSON payloads.
WIRE_NAMES = {
    "ts": "timestamp",
    "voltage": "voltage",
    "current_a": "current",
    "power_factor": "power_factor",
    "frequency": "frequency",
    "active_power": "active_power",
    "energy": "energy",
}

# Values of anomaly_status.
NORMAL = "NORMAL"
ANOMALY = "ANOMALY"
NOT_SCORED = "NOT SCORED"

# Defaults for values not set by the device or its owner.
DEFAULT_DEVICE = "ENERGY_NODE_01"
DEFAULT_TARIFF = 8.0
DEFAULT_BASE_LOAD_W = 900.0

SAMPLING_SECONDS = 3600

# Train/test cutoff: models are trained on earlier readings and evaluated on the rest.
SPLIT_DATE = "2025-09-01"
SEED = 42
