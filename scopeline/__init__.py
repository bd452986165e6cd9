"""Supply-chain ESG analytics on Spark: loading, data contracts, emissions, scores and risks."""

__version__ = "0.1.0"
