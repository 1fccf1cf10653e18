"""chainmart: Ethereum transaction analytics as Spark DataFrame jobs.

Raw transaction rows (flat Parquet, VARIANT payloads or JSON text) are staged into
one current row per transaction hash, enriched with fees and USD values, and turned
into analytical marts: whale alerts, daily fee trends, wallet profiles, a contract
leaderboard, per-block activity and failed-transaction analysis, plus data checks,
audits, reports, approximate and graph analytics, and streaming maintenance jobs.

Every step is a function over DataFrames or Columns; Spark plans and runs the work.
"""

__version__ = "0.1.0"
