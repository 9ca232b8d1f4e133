"""Query plans over the input tables for the nine standard reports and their rankings."""
