"""riskloom: card-fraud, campaign and bank-filing analytics on Spark DataFrames.

Every public job is a plain function from DataFrames (or table paths) to a
DataFrame.  Staging, intermediate and mart models, the analytical reports,
regulatory metrics, data-quality suites, the boosted-tree fraud model and the
streaming scorer all run as Spark plans; nothing is collected to the driver
except small, size-bounded summaries.
"""

__all__ = ["session", "functions", "sources", "operators", "plans", "streaming"]
