"""recordflow: key/value topic jobs (relay, words, join, JSON ingest, consumer positions) on Spark."""

__version__ = "0.1.0"
