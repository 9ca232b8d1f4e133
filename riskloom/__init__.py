"""Risk, control and remediation analytics on Apache Spark."""

from riskloom.policy import ExposureWeights, RagThresholds
from riskloom.session import build_session
from riskloom.sources.tables import Tables, load_tables

__all__ = ["ExposureWeights", "RagThresholds", "Tables", "build_session", "load_tables"]
