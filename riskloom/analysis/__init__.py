"""Drill-downs for the standard reports: remediation, exposure, controls, incidents, owners."""
