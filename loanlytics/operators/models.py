"""MLlib estimators, fitted-model summaries and scoring.

Training and scoring are MLlib stages, so fits are distributed (tree
statistics and gradients are aggregated across executors) and a fitted
``PipelineModel`` scores a batch or a stream alike. The forest is a stage of
this library (``operators/forest.py``), all others are stock ones.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.classification import GBTClassifier, LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanlytics.operators.forest import Forest
from loanlytics.schemas import CORE_FEATURES

SEED = 42
FEATURES_VEC = "features_vec"
SCALED_VEC = "scaled_vec"


def assembler(columns: list[str] = CORE_FEATURES, output: str = FEATURES_VEC) -> VectorAssembler:
    """Packs feature columns into a vector; rows with a null feature are rejected upstream."""
    return VectorAssembler(inputCols=list(columns), outputCol=output, handleInvalid="error")


def fit_unit_variance_scaler(train: DataFrame, columns: list[str] = CORE_FEATURES) -> PipelineModel:
    """Assembler plus a scaler dividing by the training sample deviation, without centring.

    A feature with zero deviation scales to 0.
    """
    stages = [assembler(columns)]
    assembled = stages[0].transform(train)
    scaler = StandardScaler(inputCol=FEATURES_VEC, outputCol=SCALED_VEC, withMean=False, withStd=True).fit(
        assembled
    )
    return PipelineModel(stages + [scaler])


def logistic(features: str, label: str = "label", reg_param: float = 0.0, elastic_net: float = 0.0,
             max_iter: int = 100, tol: float = 1e-10, standardization: bool = True) -> LogisticRegression:
    return LogisticRegression(
        featuresCol=features,
        labelCol=label,
        regParam=reg_param,
        elasticNetParam=elastic_net,
        maxIter=max_iter,
        tol=tol,
        standardization=standardization,
        fitIntercept=True,
        family="binomial",
    )


def penalised_logistic(features: str, n_rows: int, c: float = 1.0, penalty: str = "l2",
                       label: str = "label", max_iter: int = 1000, tol: float = 1e-12) -> LogisticRegression:
    """Logistic regression minimising summed log loss + ||w||^2 / (2C) (l2) or ||w||_1 / C (l1).

    MLlib minimises the *mean* log loss plus ``regParam`` times the penalty,
    so ``regParam = 1 / (C * n)`` gives the same minimiser; features are used
    as given (``standardization=False``) and the intercept is not penalised.
    """
    if penalty not in ("l1", "l2"):
        raise ValueError(f"unknown penalty {penalty!r}")
    return logistic(
        features,
        label,
        reg_param=1.0 / (c * n_rows),
        elastic_net=1.0 if penalty == "l1" else 0.0,
        max_iter=max_iter,
        tol=tol,
        standardization=False,
    )


def forest(features: str, label: str = "label", num_trees: int = 100, max_depth: int = 10,
           min_instances: int = 1, seed: int = SEED) -> Forest:
    """Bootstrap random forest with gini impurity and 32 bins; rows need an ``id``."""
    return Forest(featuresCol=features, labelCol=label, numTrees=num_trees, maxDepth=max_depth,
                  minInstancesPerNode=min_instances, seed=seed)


def boosted(features: str, label: str = "label", rounds: int = 100, max_depth: int = 6,
            step: float = 0.3, seed: int = SEED) -> GBTClassifier:
    """Gradient-boosted trees with logistic loss."""
    return GBTClassifier(
        featuresCol=features,
        labelCol=label,
        maxIter=rounds,
        maxDepth=max_depth,
        stepSize=step,
        lossType="logistic",
        seed=seed,
        maxBins=32,
    )


def with_vector(df: DataFrame, array_col: str, vector_col: str) -> DataFrame:
    return df.withColumn(vector_col, array_to_vector(F.col(array_col)))


def with_double_label(df: DataFrame, label: str = "label") -> DataFrame:
    return df.withColumn("_label_d", F.col(label).cast("double"))


def positive_probability(model_output: DataFrame, keep: list[str]) -> DataFrame:
    """Probability of class 1 and the 0/1 prediction from a classifier's output."""
    p1 = vector_to_array(F.col("probability")).getItem(1)
    return model_output.select(
        *keep,
        p1.alias("probability"),
        F.col("prediction").cast("double").alias("prediction"),
    )


def coefficient_table(spark, model, names: list[str]) -> DataFrame:
    """Intercept then one row per feature of a fitted logistic regression.

    Only the fitted weights (one per feature) leave the JVM.
    """
    rows = [("intercept", float(model.intercept))]
    rows += [(n, float(w)) for n, w in zip(names, model.coefficients.toArray())]
    return spark.createDataFrame(rows, "term string, coefficient double")
