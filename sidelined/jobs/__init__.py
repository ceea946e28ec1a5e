"""Batch jobs that read sources and stored tables, apply the ``plans`` transformations and publish the results."""
