"""Training jobs: splits, scalers, model fits, tuning and evaluation.

Model fits run on MLlib over cached training rows. Loops here iterate over
folds and candidates (a handful of model fits), never over data rows.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loanlytics.operators import encoding as E
from loanlytics.operators import metrics as MT
from loanlytics.operators import models as M
from loanlytics.operators import sampling as S
from loanlytics.operators.batched_logistic import fit_together, score_held_out
from loanlytics.operators.deep_forest import deep_forest_scores
from loanlytics.plans.applicant_tables import MODELLING_ROWS_SQL, modelling_rows
from loanlytics.schemas import CORE_FEATURES, CORE_SHORT_NAMES
from loanlytics.sources.sinks import write_parquet
from loanlytics.sources.workspace import job_path, path_exists

GRID_C = [0.1, 1.0, 10.0, 100.0]
GRID_PENALTIES = ["l1", "l2"]
POLY_NAMES = [f"{CORE_SHORT_NAMES[i]}_{CORE_SHORT_NAMES[j]}" for i in range(6) for j in range(i, 6)]


# ---------------------------------------------------------------- splits


def split_train_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate 70/30 split of the modelling rows by hashed applicant id."""
    return S.split_by_hash(modelling_rows(spark, data_dir), "id", 0.7).select("id", "split")


def split_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split with exactly ceil(0.3 n) test rows, first in hashed-id order."""
    return S.split_exact(modelling_rows(spark, data_dir), "id", 0.3).select("id", "split")


def _exact_split_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.split_exact(modelling_rows(spark, data_dir), "id", 0.3)


def assign_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five shuffled folds over the exact-split training rows."""
    train = _exact_split_rows(spark, data_dir).where(F.col("split") == "train")
    return S.assign_folds(train, "id", 5).select("id", "fold")


def assign_stratified_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five class-balanced folds over the exact-split training rows."""
    train = _exact_split_rows(spark, data_dir).where(F.col("split") == "train")
    return S.assign_folds(train, "id", 5, stratify="label").select("id", "label", "fold")


# ---------------------------------------------------------------- scaled sets


def scaler_path(spark: SparkSession, data_dir: str) -> str:
    return job_path(spark, data_dir, "models", "scaler")


def _write_scaled_sets(spark: SparkSession, data_dir: str, folder: str, scaler_to: str) -> DataFrame:
    """Both sets of ``prepare_training_sets`` as written below ``folder``, with the scaler saved to ``scaler_to``."""
    rows = write_parquet(S.split_by_hash(modelling_rows(spark, data_dir), "id", 0.7), f"{folder}/_staged")
    scaler = M.fit_unit_variance_scaler(rows.where(F.col("split") == "train"))
    scaler.write().overwrite().save(scaler_to)
    scaled = scaler.transform(rows).select(
        "id",
        "split",
        "label",
        vector_to_array(F.col(M.FEATURES_VEC)).alias("features"),
        vector_to_array(F.col(M.SCALED_VEC)).alias("scaled_features"),
    )
    train = write_parquet(scaled.where(F.col("split") == "train"), f"{folder}/train")
    test = write_parquet(scaled.where(F.col("split") == "test"), f"{folder}/test")
    return train.unionByName(test)


def prepare_training_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split 70/30 by applicant, fit the no-centring scaler on train rows, write both sets.

    The scaler sees train rows only and is saved for the scoring jobs. Train
    and test rows are written as separate Parquet tables; the result is
    their union as written. Jobs that fit models write sets of their own and
    leave these as they are.
    """
    return _write_scaled_sets(spark, data_dir, job_path(spark, data_dir, "training_sets"), scaler_path(spark, data_dir))


def _own_scaled_sets(spark: SparkSession, data_dir: str, job: str) -> DataFrame:
    folder = job_path(spark, data_dir, job)
    return _write_scaled_sets(spark, data_dir, folder, f"{folder}/scaler")


def _own_standardized_sets(spark: SparkSession, data_dir: str, job: str) -> DataFrame:
    return write_parquet(standardize_features(spark, data_dir), job_path(spark, data_dir, job, "z"))


def scale_without_centering(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-feature sample deviation and scaling factor over the training rows.

    The same training rows also fit and publish the MLlib scaler that the
    scoring jobs load.
    """
    rows = S.split_by_hash(modelling_rows(spark, data_dir), "id", 0.7).where(F.col("split") == "train")
    rows = write_parquet(rows, job_path(spark, data_dir, "scale_without_centering"))
    M.fit_unit_variance_scaler(rows).write().overwrite().save(scaler_path(spark, data_dir))
    return E.fit_sample_std(rows, CORE_FEATURES)


def standardize_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """z-scores of the six core features with train mean and population deviation."""
    rows = _exact_split_rows(spark, data_dir)
    stats = E.fit_population_stats(rows.where(F.col("split") == "train"), CORE_FEATURES)
    return E.apply_population_z(rows, stats, CORE_FEATURES, keep=["id", "split", "label"], as_array="z_features")


# ---------------------------------------------------------------- model fits


def _train_test(df: DataFrame, array_col: str) -> tuple[DataFrame, DataFrame]:
    v = M.with_double_label(M.with_vector(df, array_col, "_x"))
    return v.where(F.col("split") == "train"), v.where(F.col("split") == "test")


def fit_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unregularised logistic regression on the scaled training features."""
    train, _ = _train_test(_own_scaled_sets(spark, data_dir, "fit_logistic"), "scaled_features")
    train = _fit_input(train, train.count())
    model = M.logistic("_x", "_label_d", max_iter=100).fit(train)
    train.unpersist()
    return M.coefficient_table(spark, model, CORE_FEATURES)


def fit_logistic_l2(spark: SparkSession, data_dir: str) -> DataFrame:
    """L2 logistic regression (C = 1) on z-scored training features."""
    train, _ = _train_test(_own_standardized_sets(spark, data_dir, "fit_logistic_l2"), "z_features")
    n = train.count()
    train = _fit_input(train, n)
    try:
        model = M.penalised_logistic("_x", n, 1.0, "l2", "_label_d").fit(train)
    finally:
        train.unpersist()
    return M.coefficient_table(spark, model, CORE_FEATURES)


def _fit_and_score(estimator, train: DataFrame, test: DataFrame, save_to: str | None = None) -> DataFrame:
    """Fits on cached training rows, releases them, and returns the scored test rows."""
    train = _fit_input(train, train.count())
    try:
        model = estimator.fit(train)
    finally:
        train.unpersist()
    if save_to:
        model.write().overwrite().save(save_to)
    return M.positive_probability(model.transform(test), ["id", "label"])


def fit_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The deployed 100-tree forest fitted on scaled train rows, scoring the test rows."""
    train, test = _train_test(_own_scaled_sets(spark, data_dir, "fit_forest"), "scaled_features")
    est = M.forest("_x", "_label_d")
    return _fit_and_score(est, train, test, job_path(spark, data_dir, "models", "forest_only"))


def fit_deep_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """500 deep trees on z-scored train rows, scoring the test rows."""
    train, test = _train_test(_own_standardized_sets(spark, data_dir, "fit_deep_forest"), "z_features")
    n_train = train.count()
    train = _fit_input(train, n_train)
    try:
        scored = deep_forest_scores(train, test, n_train, "_x", "_label_d")
        return write_parquet(scored, job_path(spark, data_dir, "fit_deep_forest", "scored"))
    finally:
        train.unpersist()


def fit_boosted_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gradient-boosted trees (100 rounds, depth 6, step 0.3) on z-scored train rows."""
    train, test = _train_test(_own_standardized_sets(spark, data_dir, "fit_boosted_trees"), "z_features")
    return _fit_and_score(M.boosted("_x", "_label_d"), train, test)


def compare_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confusion counts, accuracy and hard-label ROC area of four classifiers on one split."""
    train, test = _train_test(_own_standardized_sets(spark, data_dir, "compare_models"), "z_features")
    n_train = train.count()
    train = _fit_input(train, n_train)
    candidates = {
        "logistic_l2": M.penalised_logistic("_x", n_train, 1.0, "l2", "_label_d"),
        "forest": M.forest("_x", "_label_d"),
        "boosted": M.boosted("_x", "_label_d"),
    }
    scored = deep_forest_scores(train, test, n_train, "_x", "_label_d").withColumn("model", F.lit("deep_forest"))
    for name, est in candidates.items():
        part = M.positive_probability(est.fit(train).transform(test), ["id", "label"])
        scored = scored.unionByName(part.withColumn("model", F.lit(name)))
    scored = write_parquet(scored, job_path(spark, data_dir, "compare_models", "scored"))
    train.unpersist()
    wide = MT.hard_metrics(MT.confusion_wide(scored, "label", "prediction", ["model"]))
    return wide.select("model", "tn", "fp", "fn", "tp", "accuracy", "auc_hard")


def fit_rows(train: DataFrame) -> DataFrame:
    """Training rows cached for a fit; the caller unpersists them."""
    return _fit_input(train, train.count())


# ---------------------------------------------------------------- cross-validation


MIN_ROWS_PER_FIT_PARTITION = 5_000
MAX_ROWS_PER_FIT_PARTITION = 200_000
FIT_PARTITIONS = 24
FEATURE_COLUMNS = [*CORE_FEATURES, "scaled_features", "z_features"]


def _fit_input(df: DataFrame, n_rows: int) -> DataFrame:
    """Cached fit input whose partitions depend on the rows alone.

    MLlib draws bootstrap samples by partition and position, so rows are dealt
    by id and sorted: equal rows and seed give equal trees on every cluster.
    In large sets, rows with like features come together, since they take the
    same way down a tree, whose counts then stay in the processor's cache.

    Iterative solvers run one Spark job per iteration (or tree level), so a
    small training set spread thin pays task overhead on every iteration:
    partitions hold about 5k rows at least. Up to 24 partitions are used
    while that holds, and beyond that one partition per 200k rows: each one
    sends counts for every node of a forest's level, however few its rows.
    """
    wanted = -(-n_rows // MIN_ROWS_PER_FIT_PARTITION)
    ceiling = max(FIT_PARTITIONS, -(-n_rows // MAX_ROWS_PER_FIT_PARTITION))
    order = [c for c in FEATURE_COLUMNS if c in df.columns] if wanted > FIT_PARTITIONS else []
    return df.repartition(max(1, min(wanted, ceiling)), "id").sortWithinPartitions(*order, "id").cache()


def cross_validate_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five-fold ROC area of the L2 logistic regression, per fold and on average."""
    train = S.assign_folds(_exact_split_rows(spark, data_dir).where(F.col("split") == "train"), "id", 5)
    train = write_parquet(train, job_path(spark, data_dir, "cross_validate", "folds"))
    fits = fit_together(train, CORE_FEATURES, [(1.0, "l2")], folds=5)
    scored = write_parquet(score_held_out(train, CORE_FEATURES, fits, ["id", "label"]),
                           job_path(spark, data_dir, "cross_validate", "scored"))
    auc = MT.roc_auc_score(scored, "probability", "label", ["fold"])
    sizes = train.groupBy("fold").agg(F.count(F.lit(1)).alias("n_valid"))
    total = train.agg(F.count(F.lit(1)).alias("_n"))
    per_fold = auc.join(sizes, "fold").crossJoin(F.broadcast(total)).select(
        F.col("fold").cast("string").alias("fold"),
        (F.col("_n") - F.col("n_valid")).alias("n_train"),
        "n_valid",
        "auc",
    )
    mean = per_fold.agg(
        F.lit("mean").alias("fold"),
        F.lit(None).cast("bigint").alias("n_train"),
        F.lit(None).cast("bigint").alias("n_valid"),
        F.avg("auc").alias("auc"),
    )
    return per_fold.unionByName(mean)


def _with_polynomials(df: DataFrame) -> DataFrame:
    return df.select("*", *E.polynomial_terms(CORE_FEATURES, CORE_SHORT_NAMES))


def grid_search_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validated search of C and penalty on core plus degree-2 features.

    The best candidate is refitted on all training rows and scored on the
    test rows; its test metrics are written beside the search results.
    """
    rows = _with_polynomials(_exact_split_rows(spark, data_dir))
    columns = CORE_FEATURES + POLY_NAMES
    train = S.assign_folds(rows.where(F.col("split") == "train"), "id", 5, stratify="label")
    train = write_parquet(train, job_path(spark, data_dir, "grid_search", "folds"))
    candidates = [(c, p) for c in GRID_C for p in GRID_PENALTIES]
    fits = fit_together(train, columns, candidates, folds=5)
    scored = write_parquet(score_held_out(train, columns, fits, ["id", "label"]),
                           job_path(spark, data_dir, "grid_search", "scored"))
    auc = MT.roc_auc_score(scored, "probability", "label", ["c", "penalty", "fold"])
    means = auc.groupBy("c", "penalty").agg(F.avg("auc").alias("mean_auc"))
    order = Window.orderBy(F.col("mean_auc").desc_nulls_last(), F.col("c"), F.col("penalty"))
    ranked = means.select("c", "penalty", "mean_auc", F.row_number().over(order).cast("int").alias("rank"))
    ranked = write_parquet(ranked.withColumn("best", F.col("rank") == 1),
                           job_path(spark, data_dir, "grid_search", "candidates"))
    best = ranked.where(F.col("best")).first()
    if best is not None:
        _refit_best(spark, data_dir, rows, columns, float(best["c"]), best["penalty"])
    return ranked


def _refit_best(spark, data_dir, rows, columns, c, penalty) -> None:
    rows = write_parquet(rows, job_path(spark, data_dir, "grid_search", "rows"))
    fits = fit_together(rows.where(F.col("split") == "train"), columns, [(c, penalty)])
    scored = score_held_out(rows.where(F.col("split") == "test"), columns, fits, ["id", "label"])
    scored = write_parquet(scored.withColumn("prediction", (F.col("probability") > 0.5).cast("double")),
                           job_path(spark, data_dir, "grid_search", "best_scored"))
    hard = MT.hard_metrics(MT.confusion_wide(scored))
    auc = MT.roc_auc_score(scored, "probability", "label")
    report = hard.crossJoin(auc).select(F.lit(c).alias("c"), F.lit(penalty).alias("penalty"), "*")
    write_parquet(report, job_path(spark, data_dir, "grid_search", "best_on_test"))


# ---------------------------------------------------------------- publish


def forest_path(spark: SparkSession, data_dir: str) -> str:
    return job_path(spark, data_dir, "models", "forest")


def logistic_path(spark: SparkSession, data_dir: str) -> str:
    return job_path(spark, data_dir, "models", "logistic")


def _evaluate(scored: DataFrame, name: str, n_train: int, n_test: int) -> DataFrame:
    hard = MT.hard_metrics(MT.confusion_wide(scored))
    auc = MT.roc_auc_score(scored, "probability", "label").select(F.col("auc").alias("auc_score"))
    return hard.crossJoin(auc).select(
        F.lit(name).alias("model"),
        F.lit(n_train).cast("bigint").alias("n_train"),
        F.lit(n_test).cast("bigint").alias("n_test"),
        "accuracy",
        "auc_hard",
        "auc_score",
    )


def _fit_both(spark: SparkSession, data_dir: str, job: str, paths: dict[str, str]) -> dict:
    """Fits both models on the job's own training sets and saves each with its scaler to its path."""
    sets = _own_scaled_sets(spark, data_dir, job)
    scaler = PipelineModel.load(job_path(spark, data_dir, job, "scaler"))
    raw = sets.select("id", "split", "label", *[F.col("features")[i].alias(c) for i, c in enumerate(CORE_FEATURES)])
    prepared = M.with_double_label(scaler.transform(raw))
    train = prepared.where(F.col("split") == "train")
    train = _fit_input(train, train.count())
    lr = M.logistic(M.SCALED_VEC, "_label_d", max_iter=100, tol=1e-6).fit(train)
    rf = M.forest(M.SCALED_VEC, "_label_d").fit(train)
    train.unpersist()
    logistic_model = PipelineModel(list(scaler.stages) + [lr])
    forest_model = PipelineModel(list(scaler.stages) + [rf])
    logistic_model.write().overwrite().save(paths["logistic"])
    forest_model.write().overwrite().save(paths["forest"])
    return {"logistic": logistic_model, "forest": forest_model, "raw": raw}


def train_publish_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trains logistic regression and the forest, publishes them, reloads and reports holdout metrics."""
    paths = {"logistic": logistic_path(spark, data_dir), "forest": forest_path(spark, data_dir)}
    raw = _fit_both(spark, data_dir, "train_publish", paths)["raw"]
    test = raw.where(F.col("split") == "test")
    n_train = raw.where(F.col("split") == "train").count()
    n_test = test.count()
    reports = []
    for name, path in paths.items():
        reloaded = PipelineModel.load(path)
        # Holdout predictions are written once; every metric reads them.
        scored = write_parquet(M.positive_probability(reloaded.transform(test), ["id", "label"]),
                               job_path(spark, data_dir, "holdout", name))
        reports.append(_evaluate(scored, name, n_train, n_test))
    return reports[0].unionByName(reports[1])


def model_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Saves, reloads and compares both models' predictions on the test rows; the published models stay."""
    paths = {name: job_path(spark, data_dir, "model_round_trip", name) for name in ("logistic", "forest")}
    fitted = _fit_both(spark, data_dir, "model_round_trip", paths)
    test = fitted["raw"].where(F.col("split") == "test")
    out = None
    for name, path in paths.items():
        before = M.positive_probability(fitted[name].transform(test), ["id"])
        after = M.positive_probability(PipelineModel.load(path).transform(test), ["id"]).select(
            "id", F.col("probability").alias("p2"), F.col("prediction").alias("y2"))
        joined = before.join(after, "id", "full_outer")
        differs = ~(F.col("probability").eqNullSafe(F.col("p2")) & F.col("prediction").eqNullSafe(F.col("y2")))
        row = joined.agg(
            F.lit(name).alias("model"),
            F.count(F.lit(1)).alias("n_rows"),
            F.sum(F.when(differs, 1).otherwise(0)).cast("bigint").alias("n_mismatch"),
        )
        out = row if out is None else out.unionByName(row)
    return out


def published_forest(spark: SparkSession, data_dir: str) -> PipelineModel:
    """The published scaler + forest pipeline, trained and published first if absent."""
    path = forest_path(spark, data_dir)
    if not path_exists(spark, path):
        train_publish_models(spark, data_dir)
    return PipelineModel.load(path)


def published_scaler(spark: SparkSession, data_dir: str) -> PipelineModel:
    """The published training scaler, fitted and published first if absent."""
    path = scaler_path(spark, data_dir)
    if not path_exists(spark, path):
        prepare_training_sets(spark, data_dir)
    return PipelineModel.load(path)


# Reference SQL (DuckDB) for the splits, folds and scaler statistics above.


def _unit_hash_sql(text: str) -> str:
    return f"(CAST('0x' || substr(md5({text}), 1, 8) AS BIGINT) / 4294967296.0)"


_SPLIT_HASH = _unit_hash_sql("'42:' || CAST(id AS VARCHAR)")
_FOLD_HASH = _unit_hash_sql("'fold:42:' || CAST(id AS VARCHAR)")

SPLIT_TRAIN_TEST_SQL = f"""
SELECT id, CASE WHEN {_SPLIT_HASH} < 0.7 THEN 'train' ELSE 'test' END AS split
FROM ({MODELLING_ROWS_SQL})
"""

_EXACT_SPLIT_ROWS_SQL = f"""
SELECT *, CASE WHEN row_number() OVER (ORDER BY {_SPLIT_HASH}, id) <= ceil(0.3 * count(*) OVER ())
               THEN 'test' ELSE 'train' END AS split
FROM ({MODELLING_ROWS_SQL})
"""

SPLIT_EXACT_SQL = f"SELECT id, split FROM ({_EXACT_SPLIT_ROWS_SQL})"

ASSIGN_FOLDS_SQL = f"""
SELECT id, CAST((row_number() OVER (ORDER BY {_FOLD_HASH}, id) - 1) % 5 AS INTEGER) AS fold
FROM ({_EXACT_SPLIT_ROWS_SQL}) WHERE split = 'train'
"""

ASSIGN_STRATIFIED_FOLDS_SQL = f"""
SELECT id, label,
       CAST((row_number() OVER (PARTITION BY label ORDER BY {_FOLD_HASH}, id) - 1) % 5 AS INTEGER) AS fold
FROM ({_EXACT_SPLIT_ROWS_SQL}) WHERE split = 'train'
"""

SCALE_WITHOUT_CENTERING_SQL = f"WITH t AS ({MODELLING_ROWS_SQL}) SELECT * FROM (\n" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS feature, {i + 1} AS position, count(*) AS n, stddev_samp({c}) AS std, "
    f"CASE WHEN stddev_samp({c}) > 0 THEN 1 / stddev_samp({c}) ELSE 0.0 END AS factor "
    f"FROM t WHERE {_SPLIT_HASH} < 0.7"
    for i, c in enumerate(CORE_FEATURES)
) + ")"
