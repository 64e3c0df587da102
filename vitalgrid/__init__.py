"""Spark pipelines that build model-ready sequence datasets from ICU records, and train and evaluate mortality models."""

__version__ = "0.1.0"
