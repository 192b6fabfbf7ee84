"""Table loaders and sinks."""

from tidemark.sources.tables import load, load_many
from tidemark.sources.sinks import write_csv, write_day_partitions

__all__ = ["load", "load_many", "write_csv", "write_day_partitions"]
