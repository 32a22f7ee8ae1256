"""Features of number and category columns as a stage of ``pyspark.ml`` pipelines.

Everything fitted comes from the rows passed to ``fit``; the fitted stage is saved with its
pipeline and gives the same features to new rows, also to those of a stream.
"""

from __future__ import annotations

from pyspark import keyword_only
from pyspark.ml import Estimator, Model
from pyspark.ml.functions import array_to_vector
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasOutputCol
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dinerlens.operators import features as FE


class _TableColumns(HasOutputCol, DefaultParamsReadable, DefaultParamsWritable):
    numbers = Param(Params._dummy(), "numbers", "number columns, in order", TypeConverters.toListString)
    categories = Param(Params._dummy(), "categories", "category columns, in order", TypeConverters.toListString)

    @keyword_only
    def __init__(self, *, numbers: list[str] = (), categories: list[str] = (), outputCol: str = "features"):
        super().__init__()
        self._set(numbers=list(numbers), categories=list(categories), outputCol=outputCol)


class TableFeatures(_TableColumns, Estimator):
    """Learns how to fill and scale numbers and which categories exist."""

    def _fit(self, dataset: DataFrame) -> TableFeaturesModel:
        numbers, categories = self.getOrDefault("numbers"), self.getOrDefault("categories")
        fills = FE.fit_impute(dataset, numbers, categories)
        filled = FE.apply_impute(dataset, fills, numbers)
        known = {c: FE.fit_categories(filled, c, include_null=False) for c in categories}
        model = TableFeaturesModel(numbers=numbers, categories=categories, outputCol=self.getOutputCol())
        return model._set(state={"fills": fills, "scales": FE.fit_standard(filled, numbers), "known": known})


class TableFeaturesModel(_TableColumns, Model):
    """Adds one vector: each number filled with the train mean and standardised, then an indicator
    for each known category. Missing categories take the most frequent one, new ones have no
    indicator, and a number column without any known value is 0."""

    state = Param(Params._dummy(), "state", "fills, scales and known categories")

    def _transform(self, dataset: DataFrame) -> DataFrame:
        numbers, state = self.getOrDefault("numbers"), self.getOrDefault("state")
        # Filled copies stand in a struct, so the table's own columns stay as they are.
        used = dataset.select("*", F.struct(*numbers, *self.getOrDefault("categories")).alias("_used"))
        values = []
        for c in numbers:
            x, (mean, deviation) = F.col(f"_used.{c}").cast("double"), state["scales"][c]
            x = F.when(x.isNotNull() & ~F.isnan(x), x).otherwise(F.lit(state["fills"][c]).cast("double"))
            values.append(F.coalesce((x - F.lit(mean)) / F.lit(deviation), F.lit(0.0)) if deviation else F.lit(0.0))
        for c, known in state["known"].items():
            x = F.coalesce(F.col(f"_used.{c}"), F.lit(state["fills"][c]))
            values += [F.coalesce((x == F.lit(v)).cast("double"), F.lit(0.0)) for v in known]
        # Later stages learn the width from the column, without reading a row.
        vector = array_to_vector(F.array(*values)).alias("_", metadata={"ml_attr": {"num_attrs": len(values)}})
        return used.withColumn(self.getOutputCol(), vector).drop("_used")
