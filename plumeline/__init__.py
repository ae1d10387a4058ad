"""Spark pipelines that archive pollutant readings from a paginated feed via message topics."""

__version__ = "0.1.0"
