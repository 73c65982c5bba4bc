"""gridwell: sensor and wearable time-series analytics on Spark.

Raw multi-device recordings become a labelled, regular time grid; the grid is
cleaned (outliers, gaps, noise), enriched with rolling, spectral and
temporal-pattern features, and fed to clustering, classification,
regression, forecasting and evaluation jobs.  Every job is a Spark plan built
from DataFrame operators, MLlib estimators and, where a recurrence or a small
dense solve is needed, Arrow-batched pandas functions over partitioned series.
"""

from gridwell.session import build_session, scratch_dir

__all__ = ["build_session", "scratch_dir"]
