"""Random-forest late-delivery model.

The mode encoding is fitted inside the pipeline (frequency order, unseen modes
in their own bucket), so a saved model carries the exact encoding used in
training and every serving path applies it unchanged.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import SQLTransformer, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.tuning import CrossValidator
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shiprisk.models.features import FEATURES, LABEL, fill_features
from shiprisk.session import mark_complete, path_exists

FOREST_DEFAULTS = dict(numTrees=20, maxDepth=5, impurity="gini", maxBins=32,
                       bootstrap=True, featureSubsetStrategy="auto", seed=42)
# Execution settings that leave the fitted trees unchanged: node ids are kept
# with the data between levels and more nodes are split per pass, so deep
# trees need fewer passes over the training rows.
FOREST_EXECUTION = dict(cacheNodeIds=True, maxMemoryInMB=1024)
ROWS_PER_TASK = 200_000
TREES_GRID = [10, 20, 50]
DEPTH_GRID = [5, 10, 15]


def build_pipeline(features: list[str] = FEATURES, **forest_params) -> Pipeline:
    params = {**FOREST_DEFAULTS, **FOREST_EXECUTION, **forest_params}
    indexer = StringIndexer(inputCol="shipping_mode", outputCol="mode_code",
                            handleInvalid="keep", stringOrderType="frequencyDesc")
    # A plain number instead of a category: trees limit the number of categories,
    # and misspelt modes can exceed any limit.
    number = SQLTransformer(statement="SELECT *, mode_code + 0.0D AS mode_index FROM __THIS__")
    assembler = VectorAssembler(inputCols=features, outputCol="features")
    forest = RandomForestClassifier(featuresCol="features", labelCol=LABEL, **params)
    return Pipeline(stages=[indexer, number, assembler, forest])


def model_inputs(rows: DataFrame) -> DataFrame:
    """Filled numeric features plus raw mode text, ready for the pipeline."""
    return fill_features(rows)


def spread_rows(rows: DataFrame, rows_per_task: int = ROWS_PER_TASK) -> DataFrame:
    """Rows in partitions of about ``rows_per_task``, however few partitions they came in.

    A fit keeps each partition unpacked, with a bootstrap weight and a node per tree and row,
    and reads it whole for every level. Rows are sorted, so that repeated fits agree. Up to
    ``rows_per_task`` rows stay as they are.
    """
    n = rows.count()
    if n <= rows_per_task:
        return rows
    parts = max(-(-n // rows_per_task), rows.sparkSession.sparkContext.defaultParallelism)
    return rows.repartition(parts).sortWithinPartitions(*rows.columns)


def train_forest(train: DataFrame, features: list[str] = FEATURES, **forest_params) -> PipelineModel:
    rows = spread_rows(model_inputs(train).withColumn(LABEL, F.col(LABEL).cast("double"))).persist()
    try:
        return build_pipeline(features, **forest_params).fit(rows)
    finally:
        rows.unpersist()


def score(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """Adds p_late (class-1 probability) and prediction (0/1 int)."""
    out = model.transform(model_inputs(rows))
    return out.withColumn("p_late", vector_to_array("probability").getItem(1)) \
              .withColumn("prediction", F.col("prediction").cast("int")) \
              .drop("mode_code", "features", "rawPrediction", "probability")


def save_model(model: PipelineModel, path: str) -> str:
    model.write().overwrite().save(path)
    mark_complete(SparkSession.active(), path)
    return path


def load_model(spark: SparkSession, path: str) -> PipelineModel:
    """Reload a saved model; a missing folder is an error, never an empty result."""
    if not path_exists(spark, path):
        raise FileNotFoundError(f"no saved model at {path}")
    return PipelineModel.load(path)


def param_grid(trees=TREES_GRID, depths=DEPTH_GRID) -> list[tuple[int, int]]:
    """Grid points ordered by trees, then depth: on equal scores the first,
    i.e. the smaller model, wins."""
    return [(t, d) for t in trees for d in depths]


def tune_forest(train: DataFrame, fold_col: str, folds: int = 5, trees=TREES_GRID,
                depths=DEPTH_GRID, parallelism: int = 4, seed: int = 42):
    """Cross-validate the grid on ``train`` (folds from ``fold_col``), refit the
    best point on all of ``train``; returns (model, [(trees, depth, mean_auc)])."""
    pipeline = build_pipeline(seed=seed)
    forest = pipeline.getStages()[-1]
    grid = param_grid(trees, depths)
    maps = [{forest.numTrees: t, forest.maxDepth: d} for t, d in grid]
    evaluator = BinaryClassificationEvaluator(labelCol=LABEL, rawPredictionCol="rawPrediction",
                                              metricName="areaUnderROC", numBins=0)
    cv = CrossValidator(estimator=pipeline, estimatorParamMaps=maps, evaluator=evaluator,
                        numFolds=folds, foldCol=fold_col, seed=seed, parallelism=parallelism)
    rows = model_inputs(train).withColumn(LABEL, F.col(LABEL).cast("double"))
    rows = spread_rows(rows.withColumn(fold_col, F.col(fold_col).cast("int"))).persist()
    try:
        cv_model = cv.fit(rows)
    finally:
        rows.unpersist()
    metrics = [(t, d, float(m)) for (t, d), m in zip(grid, cv_model.avgMetrics)]
    return cv_model.bestModel, metrics
