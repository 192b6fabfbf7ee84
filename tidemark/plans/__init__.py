"""Analytics jobs, one module per domain.

Each job has a core function over DataFrames with its parameters, and a
``run_<job>(spark, root)`` runner that loads the tables under ``root`` and calls it
with default parameters suited to the extracts (activity through mid-2021).
"""
