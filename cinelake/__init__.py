"""Ingest, analyse and classify a catalogue of movies and shows on Spark."""

__version__ = "0.1.0"
