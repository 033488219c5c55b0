"""Category churn analytics for business customers, on Apache Spark.

Predicts which product categories active customers are about to stop buying, explains each
prediction, and estimates the revenue at risk.
"""

from ebbwatch.errors import DataQualityError, MissingInputError
from ebbwatch.settings import Boosting, Settings

__all__ = ["Boosting", "DataQualityError", "MissingInputError", "Settings"]
