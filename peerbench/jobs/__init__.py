"""Batch jobs that read sources and publish tables to a store."""
