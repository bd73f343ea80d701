"""Machine learning on Spark: data preparation, training, evaluation, and batch or stream scoring.

The top-level API covers the workflow from CSV files to a trained classifier. Prebuilt jobs are in
``sparkfit.plans``, and all other building blocks are in ``sparkfit.operators``.
"""

import sys

from pyspark import cloudpickle

from sparkfit.operators.features import Clipper, Imputer, Interactions
from sparkfit.operators.neural.networks import SequenceTransformer
from sparkfit.operators.neural.scoring import classify
from sparkfit.operators.splits import three_way_split
from sparkfit.operators.tabular import train_from_csv
from sparkfit.runtime.folders import Folder
from sparkfit.runtime.session import build_session
from sparkfit.sources.csv_files import CsvLoader

__version__ = "0.1.0"
__all__ = [
    "Clipper",
    "CsvLoader",
    "Folder",
    "Imputer",
    "Interactions",
    "SequenceTransformer",
    "build_session",
    "classify",
    "three_way_split",
    "train_from_csv",
]

# Pickle helpers by value into task closures so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
