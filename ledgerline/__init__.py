"""ledgerline: retail-banking analytics on Spark DataFrames.

Cleaning and profiling of raw card feeds, feature derivation, rebalancing,
model training and evaluation, document chunking and permission-aware
retrieval, personal-data masking, and validation of logged model output.
Every operator takes and returns DataFrames or Columns, so the same job runs
on a laptop or a cluster.
"""

__version__ = "0.1.0"
