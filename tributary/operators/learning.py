"""Model fitting with Spark ML: clustering and classification of numeric features.

Training runs as distributed Spark jobs (``pyspark.ml``); nothing is
collected to the driver but the fitted model's parameters.

Fitting passes over its input many times (one pass per k-means iteration,
per indexer and per tree level). The input is therefore checkpointed once to
the session's shared checkpoint folder before fitting: every later pass reads
the written rows instead of recomputing the scan, deduplication and parsing
behind them, and a lost executor costs a re-read, not a recomputation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import FeatureHasher, IndexToString, StandardScaler, StringIndexer, VectorAssembler
from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tributary.streaming.workspace import checkpointed


def kmeans_clusters(df: DataFrame, features: Sequence[str], k: int, seed: int = 7) -> DataFrame:
    """Each row with ``cluster``, its k-means cluster over standardised ``features``.

    The assembled rows are checkpointed; the standardised copy the iterations
    read is kept in executor memory (spilling to disk) only while fitting.
    """
    assembler = VectorAssembler(inputCols=list(features), outputCol="_raw")
    base = checkpointed(assembler.transform(df))
    scaler = StandardScaler(inputCol="_raw", outputCol="_features", withMean=True, withStd=True).fit(base)
    scaled = scaler.transform(base).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        model = KMeans(featuresCol="_features", predictionCol="cluster", k=k, seed=seed).fit(scaled)
    finally:
        scaled.unpersist()
    clustered = model.transform(scaler.transform(base))
    return clustered.drop("_raw", "_features").withColumn("cluster", F.col("cluster").cast("int"))


def kmeans_centres(points: DataFrame, scales: dict[str, float], weight: str, k: int, seed: int = 7, starts: int = 3) -> DataFrame:
    """``(cluster, <features>, <weight>)``: k-means centres of distinct weighted ``points``, with the weight nearest to each.

    ``scales`` maps every feature to the width that counts as distance 1;
    centres are in the features' own units. The best of ``starts`` runs is
    taken. ``points`` must be few enough for one task, such as the distinct
    values of a bounded grid: in one sorted partition all sums have a fixed
    order, so equal points always give equal centres. Up to ``k`` points are
    their own centres.
    """
    features = list(scales)
    scaled = points.select(*((F.col(f) / F.lit(float(w))).alias(f) for f, w in scales.items()), F.col(weight).cast("double").alias(weight))
    vectors = VectorAssembler(inputCols=features, outputCol="_features").transform(scaled.repartition(1).sortWithinPartitions(*features))
    base = checkpointed(vectors)
    columns = [*(F.col(f).cast("double").alias(f) for f in features), F.col(weight).cast("bigint").alias(weight)]
    if base.count() <= k:
        return points.select((F.row_number().over(Window.orderBy(*features)) - 1).alias("cluster"), *columns)
    fit = lambda n: KMeans(featuresCol="_features", predictionCol="cluster", weightCol=weight, k=k, seed=seed + n, maxIter=200, tol=1e-3).fit(base)
    best = min((fit(n) for n in range(starts)), key=lambda model: model.summary.trainingCost)
    centres = [(i, *(float(x) * w for x, w in zip(centre, scales.values()))) for i, centre in enumerate(best.clusterCenters())]
    found = points.sparkSession.createDataFrame(centres, ", ".join(["cluster int", *(f"{f} double" for f in features)]))
    nearest = best.transform(base).groupBy("cluster").agg(F.sum(weight).cast("bigint").alias(weight))
    return found.join(nearest, "cluster")


def label_classifier(
    train: DataFrame,
    label: str,
    numeric: Sequence[str],
    categorical: Sequence[str] = (),
    trees: int = 10,
    depth: int = 8,
    seed: int = 11,
    bins: int = 32,
    hashed: int = 32,
):
    """Fit a random forest predicting ``label`` from numeric and categorical columns.

    Categorical columns are hashed into ``hashed`` indicator features, so they
    may have any number of values, unseen ones included. The fitted pipeline adds
    ``predicted``, the label as text. Fitting costs one pass over the input
    per tree level for all trees together; on the activity readings accuracy
    levels off by 10 trees of depth 8.
    """
    hashers = [FeatureHasher(inputCols=[c], outputCol="_hash_" + c, numFeatures=hashed) for c in categorical]
    label_ix = StringIndexer(inputCol=label, outputCol="_label")
    assembler = VectorAssembler(
        inputCols=list(numeric) + ["_hash_" + c for c in categorical], outputCol="_features", handleInvalid="keep"
    )
    forest = RandomForestClassifier(
        featuresCol="_features", labelCol="_label", predictionCol="_predicted",
        numTrees=trees, maxDepth=depth, seed=seed, maxBins=bins,
    )
    pipeline = Pipeline(stages=[*hashers, label_ix, assembler, forest])
    model = pipeline.fit(train)
    labels = model.stages[len(hashers)].labels
    to_text = IndexToString(inputCol="_predicted", outputCol="predicted", labels=labels)
    return model, to_text
