"""The base class of this package's Spark ML pipeline stages."""

from pyspark.ml import Transformer
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable


class SavableStage(Transformer, DefaultParamsReadable, DefaultParamsWritable):
    """A persistable transformer fully defined by its params, which are passed as keyword arguments."""

    def __init__(self, **params):
        super().__init__()
        self._set(**params)
