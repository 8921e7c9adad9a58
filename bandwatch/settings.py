"""Defaults of the alert job. Every job takes these as arguments, so a caller can
change window size, slide, lateness or the code-to-metric mapping without code edits."""

from __future__ import annotations

from dataclasses import dataclass, field

# Which metric each rule code tests: 101 too dry, 102 too wet, 103 too cold, 104 too hot.
CODE_METRICS = {"101": "humidity", "102": "humidity", "103": "temperature", "104": "temperature"}

# Which mean column each metric is tested on.
METRIC_MEANS = {"temperature": "t_avg", "humidity": "h_avg"}

# The seven columns of the rule file, in file order.
RULE_COLUMNS = ["id", "humidity_min", "humidity_max", "temperature_min", "temperature_max", "code", "message"]

# The topic that devices and gateways publish readings to.
READINGS_TOPIC = "fac09_sensor_readings"

# The seven columns of a topic record as Spark's Kafka source delivers it.
RECORD_COLUMNS = ["key", "value", "topic", "partition", "offset", "timestamp", "timestampType"]


@dataclass(frozen=True)
class WindowSpec:
    """Event-time windowing of the alert job: 60 s windows every 30 s, 10 s lateness."""

    size: str = "60 seconds"
    slide: str = "30 seconds"
    delay: str = "10 seconds"
    size_seconds: int = 60
    slide_seconds: int = 30
    delay_seconds: int = 10


DEFAULT_WINDOWS = WindowSpec()


@dataclass(frozen=True)
class AlertSettings:
    windows: WindowSpec = DEFAULT_WINDOWS
    code_metrics: dict = field(default_factory=lambda: dict(CODE_METRICS))
    # Rule tables are hand-written configuration; above this many bands the match
    # falls back from a broadcast to a shuffle join.
    max_broadcast_bands: int = 100_000


DEFAULT_SETTINGS = AlertSettings()
