"""loanlens: credit-default analytics on Spark.

Builds per-client credit-history features, profiles the source tables,
trains and calibrates boosted-tree default models with MLlib, evaluates
scores across decision thresholds, applies accept / review / reject
policies and explains each decision with tree Shapley attributions.
Every operator takes and returns Spark DataFrames.
"""

__all__ = ["operators", "sources", "functions", "plans", "streaming"]
