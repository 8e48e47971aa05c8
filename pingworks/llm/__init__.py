"""Preparing text corpora for model training: filters, deduplication, tokenising and packing.

Each module holds one operator with a general interface over DataFrames;
``jobs`` applies them with standard parameters to the tables of a data folder.
Python inside tasks works on Arrow batches, so on a cluster ship the package
to the executors (``--py-files``).
"""
