"""Regime models and forecasters, fitted and scored as Spark jobs."""
