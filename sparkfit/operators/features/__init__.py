"""Feature stages for ``pyspark.ml`` pipelines.

Fitting aggregates the training data. Transforming is a projection or a lookup join, so a fitted
stage works on both batch and streaming DataFrames.
"""

from sparkfit.operators.features.cleaning import (
    Clipper,
    Imputer,
    MinMaxScaler,
    RobustCleaner,
)
from sparkfit.operators.features.encoding import RankEncoder, TargetEncoder
from sparkfit.operators.features.expansion import Interactions
from sparkfit.operators.features.selection import CorrelationSelector, VarianceSelector
from sparkfit.operators.features.stage import FeatureEstimator, FeatureTransformer

__all__ = [
    "Clipper",
    "CorrelationSelector",
    "FeatureEstimator",
    "FeatureTransformer",
    "Imputer",
    "Interactions",
    "MinMaxScaler",
    "RankEncoder",
    "RobustCleaner",
    "TargetEncoder",
    "VarianceSelector",
]
