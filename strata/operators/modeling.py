"""Learned views of the bank customers: churn probability and customer segments.

Both run on Spark ML. Only model parameters (coefficients, k centres, a few
means) come back to the driver; rows stay on the executors.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import Imputer, StandardScaler, VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.functions.values import nan_to_null
from strata.operators.ranking import equal_groups, global_rank
from strata.session import new_work_dir

# Activity columns the churn model learns from: inactivity, contacts, card
# use and how transactions changed. Demographic columns added nothing but noise.
CHURN_FEATURES = (
    "months_inactive_12_mon", "contacts_count_12_mon", "total_trans_ct", "avg_utilization_ratio",
    "total_trans_amt", "total_ct_chng_q4_q1", "total_revolving_bal", "total_relationship_count",
    "total_amt_chng_q4_q1",
)
# L2 penalty of the logistic regression; keeps small deliveries from overfitting.
CHURN_REGULARIZATION = 0.05
# Credit and activity columns that define customer segments.
SEGMENT_FEATURES = ("credit_limit", "total_trans_amt", "total_trans_ct", "avg_utilization_ratio",
                    "months_inactive_12_mon")


def client_labels(customers: DataFrame, features=CHURN_FEATURES) -> DataFrame:
    """One row per client: the largest churn flag and the features of one of its rows."""
    pick = F.min(F.struct(*[nan_to_null(F.col(c).cast("double")).alias(c) for c in features]))
    return (customers.groupBy("clientnum")
            .agg(F.max("is_churned").alias("label"), pick.alias("f"))
            .select("clientnum", F.col("label").cast("double").alias("label"), "f.*"))


def _stored(rows: DataFrame, label: str) -> DataFrame:
    """The rows, computed once and kept in the shared working folder."""
    spark = rows.sparkSession
    folder = new_work_dir(spark, label)
    rows.write.parquet(folder)
    return spark.read.parquet(folder)


def _fitted_score(clients: DataFrame, features) -> Column:
    """Churn probability as an expression of the features, from a model fitted on `clients`."""
    imputed = [f"{c}_filled" for c in features]
    imputer, _, scaler, model = Pipeline(stages=[
        Imputer(inputCols=list(features), outputCols=imputed, strategy="median"),
        VectorAssembler(inputCols=imputed, outputCol="raw_features"),
        StandardScaler(inputCol="raw_features", outputCol="features", withMean=True, withStd=True),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=100,
                           regParam=CHURN_REGULARIZATION),
    ]).fit(clients).stages
    medians = imputer.surrogateDF.first()
    margin = F.lit(float(model.intercept))
    for c, mean, deviation, weight in zip(features, scaler.mean, scaler.std, model.coefficients):
        if deviation:
            filled = F.coalesce(F.col(c), F.lit(float(medians[c])))
            margin += (filled - float(mean)) * float(weight / deviation)
    return 1 / (1 + F.exp(-margin))


def churn_prediction(customers: DataFrame, folds: int = 5, features=CHURN_FEATURES) -> DataFrame:
    """Out-of-fold churn probability for every client.

    Clients are split into `folds` groups by a hash of the client number; each
    group is scored by a model fitted on the other groups only, so no client
    is scored by a model that saw its rows. Missing values are filled with
    medians learned on the training folds.
    """
    fold = F.pmod(F.xxhash64("clientnum"), F.lit(folds))
    clients = _stored(client_labels(customers, features).withColumn("fold", fold), "churn-clients")
    score = F.coalesce(*(
        F.when(F.col("fold") == k, _fitted_score(clients.where(F.col("fold") != k), features))
        for k in range(folds)))
    return clients.select("clientnum", score.alias("churn_probability"))


def churn_lift_by_decile(customers: DataFrame, folds: int = 5, groups: int = 10) -> DataFrame:
    """Churn rate per decile of out-of-fold churn probability (decile 1 highest).

    Clients are ranked by a distributed sort; decile sizes differ by at most
    one, larger deciles first.
    """
    labels = client_labels(customers, ()).select("clientnum", "label")
    scored = churn_prediction(customers, folds).join(labels, "clientnum")
    ranked = global_rank(scored, F.col("churn_probability").desc(), F.col("clientnum"),
                         total_name="clients_total")
    decile = equal_groups(F.col("rank"), F.col("clients_total"), groups)
    return (ranked.withColumn("decile", decile).groupBy("decile")
            .agg(F.count(F.lit(1)).alias("clients"), F.sum("label").cast("long").alias("churned"))
            .withColumn("churn_rate", F.col("churned") / F.col("clients")))


def _distances(features, centres) -> Column:
    """Squared distance to each centre, in order."""
    return F.array(*[reduce(lambda a, b: a + b, [
        (F.col(f) - F.lit(float(c))) ** 2 for f, c in zip(features, centre)]) for centre in centres])


def _nearest(distances: Column) -> Column:
    """Index of the nearest centre, the smallest index on ties."""
    return (F.array_position(distances, F.array_min(distances)) - 1).cast("int")


def customer_segments(customers: DataFrame, k: int = 5, seed: int = 7,
                      features=SEGMENT_FEATURES) -> DataFrame:
    """Assign customer rows to k segments of similar standardised credit and activity.

    Rows with any feature missing (NaN counts as missing) are left out. Spark
    ML's k-means gives the starting centres. Segments are then rebuilt around
    their means until no row is nearer to another segment's mean than to its
    own. A segment that empties is restarted at the row farthest from its
    centre; fewer distinct rows than segments are an error.
    """
    values = [nan_to_null(F.col(c).cast("double")).alias(c) for c in features]
    rows = customers.select("clientnum", *values).dropna(subset=list(features))
    moments = rows.agg(*[F.avg(c).alias(f"m_{c}") for c in features],
                       *[F.stddev_pop(c).alias(f"s_{c}") for c in features]).first()
    z_names = [f"z_{c}" for c in features]
    scaled = _stored(rows.select("clientnum", *[
        ((F.col(c) - F.lit(moments[f"m_{c}"])) / F.lit(moments[f"s_{c}"] or 1.0)).alias(z)
        for c, z in zip(features, z_names)]), "segments")

    start = KMeans(k=k, seed=seed, maxIter=50, tol=0.0, featuresCol="v").fit(
        VectorAssembler(inputCols=z_names, outputCol="v").transform(scaled))
    centres = [list(map(float, c)) for c in start.clusterCenters()]
    segment, means = None, False  # the segments whose means the centres are
    while True:
        distances = _distances(z_names, centres)
        nearest = _nearest(distances)
        own = F.get(distances, segment) if means else F.lit(float("inf"))
        misplaced = F.count_if(own > F.array_min(distances) * (1 + 1e-9) + 1e-18)
        stats = {r["segment"]: r for r in scaled.groupBy(nearest.alias("segment")).agg(
            misplaced.alias("misplaced"), *[F.avg(z).alias(z) for z in z_names]).collect()}
        if not any(r["misplaced"] for r in stats.values()):
            return scaled.select("clientnum", segment.alias("segment"))
        segment, means = nearest, len(stats) == k
        if not means:
            far = scaled.orderBy(F.array_min(distances).desc(), "clientnum").select(
                F.array_min(distances).alias("distance"), *z_names).first()
            if not far["distance"]:
                raise ValueError(f"fewer distinct rows than {k} segments")
            empty = min(set(range(k)) - set(stats))
            centres[empty] = [float(far[z]) for z in z_names]
            continue
        centres = [[float(stats[j][z]) for z in z_names] for j in range(k)]
