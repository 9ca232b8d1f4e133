"""Sketches and sampling for approximate results with known error and bounded memory."""
