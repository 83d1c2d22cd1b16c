"""Load, validate, curate and analyse clinical-study registries with Spark."""

__version__ = "0.1.0"
