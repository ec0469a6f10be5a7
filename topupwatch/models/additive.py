"""A generalized linear model over the features available when a top-up starts.

All features are categorical, so any number of records can be aggregated into weighted cells before
fitting with MLlib. The fitted model is a table of effects. Scoring is a join that works on both batch
and streaming DataFrames, and unseen levels have zero effect.
"""

import math
from collections.abc import Callable, Mapping
from dataclasses import dataclass

import pyarrow as pa
from pyspark.ml import Estimator
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    floor,
    lit,
    log2,
    row_number,
    substring,
)

from topupwatch.functions.numbers import parse_fee, parse_int
from topupwatch.operators.lookups import materialize_lookup
from topupwatch.storage import materialize

# Fields that must be decoded from the log in addition to the core fields.
INPUT_FIELDS = ("channelCode", "sysId", "prodCnt", "shouldfee")

_LARGE_CELL_SHARE = 0.01
_L2_PENALTY = 5.0
_INTERCEPT = "(intercept)"
_EFFECTS_SCHEMA = "level string, effect double"
# Round effects so that predictions do not depend on task completion order.
_DIGITS = 4


def factor_columns() -> dict[str, Column]:
    """Return the model's categorical features as non-null string columns derived from an accepted record."""
    factors = {
        "province_code": col("provinceCode"),
        "channel": col("channelCode"),
        "system": col("sysId"),
        "route": concat_ws("/", "channelCode", "sysId"),
        "products": parse_int("prodCnt"),
        "price_octave": floor(log2(parse_fee("shouldfee"))),
        "hour_of_day": substring("requestId", 9, 2),
    }
    return {
        name: concat_ws("=", lit(name), column.cast("string"))
        for name, column in factors.items()
    }


@dataclass(frozen=True)
class AdditiveModel:
    """An intercept and a lookup table of ``effect`` by ``level``. Each level is prefixed with its factor name."""

    intercept: float
    effects: DataFrame

    def with_score(
        self, df: DataFrame, factors: Mapping[str, Column] | None = None
    ) -> DataFrame:
        """Add ``score``: the intercept plus the effects of ``factors``, which default to :func:`factor_columns`."""
        factors = factors or factor_columns()
        effects = (coalesce(f"effect_of_{factor}", lit(0.0)) for factor in factors)
        score = sum(effects, lit(self.intercept))
        return _join_factor_values(df, factors, self.effects, "effect").select(
            *df.columns, score.alias("score")
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model to a new folder as a Parquet table of ``level`` and ``effect``."""
        intercept = spark.createDataFrame(
            pa.table({"level": [_INTERCEPT], "effect": [self.intercept]})
        )
        intercept.unionByName(self.effects).hint("rebalance").write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "AdditiveModel":
        """Read a model written by :meth:`save`."""
        terms = spark.read.schema(_EFFECTS_SCHEMA).parquet(path)
        is_intercept = col("level") == _INTERCEPT
        return cls(
            terms.where(is_intercept).first()["effect"],
            materialize_lookup(terms.where(~is_intercept)),
        )


class TrainingSet:
    """Counts of accepted records by cell (a combination of levels) and ``label``, which must have low cardinality.

    Records in the same cell are correlated during an outage and may be duplicates. A cell's weight
    therefore saturates once its size is both above average and a significant fraction of the log.
    Downweighting depends only on proportions, so a longer log of the same traffic has the same relative weights.

    Every observed level gets an effect; L2 regularization shrinks the effects of rare levels towards zero.
    """

    def __init__(self, records: DataFrame, label: Column):
        self._factors = {name: col(name) for name in factor_columns()}
        group_columns = [
            column.alias(name) for name, column in factor_columns().items()
        ]
        counts = records.groupBy(
            *group_columns, label.cast("double").alias("label")
        ).count()
        counts = materialize(
            counts.withColumn(
                "size", F.sum("count").over(Window.partitionBy(*self._factors))
            )
        )
        num_records, num_cells = counts.agg(
            F.sum("count"), F.round(F.sum(col("count") / col("size")))
        ).first()
        large_cell_threshold = (
            num_records * max(_LARGE_CELL_SHARE, 1 / num_cells) if num_records else 1
        )
        self._cells = counts.withColumn(
            "weight", col("count") / (1 + col("size") / large_cell_threshold)
        )

        distinct_levels = counts.unpivot(
            [], list(self._factors), "factor", "level"
        ).distinct()
        index = row_number().over(Window.partitionBy("factor").orderBy("level")) - 1
        self._levels = materialize(distinct_levels.withColumn("index", index))
        self._sizes = dict(sorted(self._levels.groupBy("factor").count().collect()))
        self._indices = materialize_lookup(self._levels.select("level", "index"))

    def fit_logistic(self) -> AdditiveModel:
        """Fit a logistic regression that predicts the log-odds of a binary (0/1) label."""
        positive_weight, total_weight = self._label_total(self._cells)
        if not 0 < positive_weight < total_weight:
            return self._constant(
                math.log((positive_weight + 1) / (total_weight - positive_weight + 1))
            )
        estimator = LogisticRegression(
            regParam=_L2_PENALTY / total_weight, standardization=False, tol=1e-4
        )
        return self._fit(estimator, self._cells)

    def fit_linear(self) -> AdditiveModel:
        """Fit a least-squares model to the label."""
        return self._fit_linear(self._cells)

    def refit_linear(
        self, model: AdditiveModel, relabel: Callable[[Column, Column], Column]
    ) -> AdditiveModel:
        """Fit a least-squares model to ``relabel(label, score)``, using scores from ``model``."""
        scored = model.with_score(self._cells, self._factors)
        return self._fit_linear(
            scored.withColumn("label", relabel(col("label"), col("score")))
        )

    def _fit_linear(self, cells: DataFrame) -> AdditiveModel:
        _, total_weight = self._label_total(self._cells)
        if not total_weight:
            return self._constant(0.0)
        return self._fit(
            LinearRegression(
                regParam=_L2_PENALTY / total_weight, standardization=False
            ),
            cells,
        )

    def _constant(self, intercept: float) -> AdditiveModel:
        empty_effects = self._levels.select("level", lit(0.0).alias("effect")).limit(0)
        return AdditiveModel(round(intercept, _DIGITS), empty_effects)

    def _fit(self, estimator: Estimator, cells: DataFrame) -> AdditiveModel:
        model = estimator.setWeightCol("weight").fit(self._with_features(cells))
        terms = {
            "factor": [
                factor
                for factor, cardinality in self._sizes.items()
                for _ in range(cardinality)
            ],
            "index": [
                index
                for cardinality in self._sizes.values()
                for index in range(cardinality)
            ],
            "effect": model.coefficients.toArray().round(_DIGITS),
        }
        effects = self._levels.join(
            cells.sparkSession.createDataFrame(pa.table(terms)), ["factor", "index"]
        )
        return AdditiveModel(
            round(model.intercept, _DIGITS),
            materialize_lookup(effects.select("level", "effect")),
        )

    def _with_features(self, cells: DataFrame) -> DataFrame:
        # OneHotEncoder drops the last category, so declare one extra, unused category per factor.
        index_columns = [
            col(f"index_of_{factor}").alias(
                factor,
                metadata={"ml_attr": {"type": "nominal", "num_vals": cardinality + 1}},
            )
            for factor, cardinality in self._sizes.items()
        ]
        indexed = _join_factor_values(
            cells, self._factors, self._indices, "index"
        ).select("label", "weight", *index_columns)
        vector_columns = [f"{factor}_vector" for factor in self._sizes]
        encoded = (
            OneHotEncoder(inputCols=list(self._sizes), outputCols=vector_columns)
            .fit(indexed)
            .transform(indexed)
        )
        return VectorAssembler(
            inputCols=vector_columns, outputCol="features"
        ).transform(encoded)

    @staticmethod
    def _label_total(cells: DataFrame) -> tuple[float, float]:
        weighted_label_sum, total_weight = cells.agg(
            F.sum(col("label") * col("weight")), F.sum("weight")
        ).first()
        return weighted_label_sum or 0.0, total_weight or 0.0


def _join_factor_values(
    df: DataFrame, factors: Mapping[str, Column], lookup: DataFrame, value_name: str
) -> DataFrame:
    """Left-join a (level, value) lookup table to add a ``<value_name>_of_<factor>`` column for each factor."""
    for factor, column in factors.items():
        join_key = f"level_of_{factor}"
        df = df.join(
            lookup.toDF(join_key, f"{value_name}_of_{factor}"),
            column == col(join_key),
            "left",
        )
    return df
