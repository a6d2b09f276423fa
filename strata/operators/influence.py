"""A fitted model of how attributes shift the likelihood of a boolean outcome.

A regularised logistic regression (Spark ML, trained on the executors) over one-hot encoded categorical
attributes and numeric attributes with missing values imputed by the median. Its coefficients say, for
each attribute value or numeric unit, how the log-odds of the outcome move with everything else held
fixed, which complements the one-condition-at-a-time lifts of ``drivers.key_influencers``. Only the
coefficient vector, one entry per attribute value, comes back to the driver.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import Imputer, OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

LABEL = "__label"
FEATURES = "__features"
MISSING = "(missing)"
UNSEEN = "(unseen)"


@dataclass
class InfluenceModel:
    """The fitted pipeline and the attributes it was fitted on."""

    pipeline: PipelineModel
    categorical: list[str]
    numeric: list[str]
    spark: SparkSession

    def terms(self) -> DataFrame:
        """One row per model term: feature, term, coefficient, odds_ratio (exp of the coefficient).

        Categorical terms read '= v' (a missing value is '= (missing)', one not seen in training '= (unseen)'), numeric
        terms 'per unit'; the intercept is feature '(intercept)'. Sorted by absolute coefficient.
        """
        indexer = self.pipeline.stages[0]
        lr = self.pipeline.stages[-1]
        coefficients = lr.coefficients.toArray().tolist()
        names: list[tuple[str, str]] = []
        for feature, labels in zip(self.categorical, indexer.labelsArray):
            names += [(feature, f"= {v}") for v in labels] + [(feature, f"= {UNSEEN}")]
        names += [(feature, "per unit") for feature in self.numeric]
        rows = [(f, t, float(c), math.exp(c)) for (f, t), c in zip(names, coefficients)]
        rows.append(("(intercept)", "", float(lr.intercept), math.exp(lr.intercept)))
        df = self.spark.createDataFrame(rows, "feature string, term string, coefficient double, odds_ratio double")
        return df.orderBy(F.abs("coefficient").desc(), "feature", "term")

    def score(self, df: DataFrame) -> DataFrame:
        """``df`` with the fitted probability of the outcome as ``likelihood``."""
        scored = self.pipeline.transform(_inputs(df, self.categorical, self.numeric, None, keep=True))
        likelihood = F.get(vector_to_array(F.col("probability")), 1).alias("likelihood")
        return scored.select(*[F.col(f"`{c}`") for c in df.columns], likelihood)


def _inputs(df: DataFrame, categorical: Sequence[str], numeric: Sequence[str], target: Column | None,
            keep: bool = False) -> DataFrame:
    cols = [F.coalesce(F.col(c).cast("string"), F.lit(MISSING)).alias(f"__cat_{c}") for c in categorical]
    cols += [F.col(c).cast("double").alias(f"__num_{c}") for c in numeric]
    if target is not None:
        cols.append(F.coalesce(target, F.lit(False)).cast("double").alias(LABEL))
    return df.select(*(["*"] if keep else []), *cols)


def fit_influence_model(df: DataFrame, target: Column, categorical: Sequence[str], numeric: Sequence[str],
                        reg_param: float = 0.01, max_iter: int = 100) -> InfluenceModel:
    """Fit the outcome model on every row of ``df`` (the input is cached for the iterations)."""
    categorical, numeric = list(categorical), list(numeric)
    data = _inputs(df, categorical, numeric, target).persist()
    try:
        stages = [
            StringIndexer(inputCols=[f"__cat_{c}" for c in categorical],
                          outputCols=[f"__idx_{c}" for c in categorical],
                          handleInvalid="keep", stringOrderType="alphabetAsc"),
            OneHotEncoder(inputCols=[f"__idx_{c}" for c in categorical],
                          outputCols=[f"__vec_{c}" for c in categorical], dropLast=False),
            Imputer(inputCols=[f"__num_{c}" for c in numeric], outputCols=[f"__imp_{c}" for c in numeric],
                    strategy="median"),
            VectorAssembler(inputCols=[f"__vec_{c}" for c in categorical] + [f"__imp_{c}" for c in numeric],
                            outputCol=FEATURES),
            LogisticRegression(featuresCol=FEATURES, labelCol=LABEL, regParam=reg_param, elasticNetParam=0.0,
                               maxIter=max_iter, standardization=True),
        ]
        pipeline = Pipeline(stages=stages).fit(data)
    finally:
        data.unpersist()
    return InfluenceModel(pipeline, categorical, numeric, df.sparkSession)


def held_out_auc(df: DataFrame, target: Column, categorical: Sequence[str], numeric: Sequence[str],
                 train_share: float = 0.8, seed: int = 17, **fit_args) -> float:
    """Area under the ROC curve on a held-out split, to check that the model ranks outcomes."""
    train, test = df.randomSplit([train_share, 1 - train_share], seed=seed)
    model = fit_influence_model(train, target, categorical, numeric, **fit_args)
    scored = model.pipeline.transform(_inputs(test, categorical, numeric, target))
    return BinaryClassificationEvaluator(labelCol=LABEL, rawPredictionCol="rawPrediction",
                                         metricName="areaUnderROC").evaluate(scored)
