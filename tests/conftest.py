"""Shared pytest fixtures."""

from tests.support.fixtures import data_dir, empty_dir, odd_dir, sample_dir, spark

__all__ = ["data_dir", "empty_dir", "odd_dir", "sample_dir", "spark"]
