"""Client segments by recency, frequency and spend."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    avg,
    col,
    greatest,
    lit,
    log1p,
    stddev_pop,
    struct,
)

from starmart.execution import checkpoint

NUM_SEGMENTS = 5
CLIENTS_PER_PARTITION = 500_000

_MIN_PARTITIONS = 8
_SEED = 7
_INIT_STEPS = 3
_MAX_ITERATIONS = 100
# Training stops when no centre moves further than this, in standard deviations.
_TOLERANCE = 0.01


def _features() -> list[Column]:
    spend = greatest(col("revenue").cast("double"), lit(0.0))
    return [col("recency_days").cast("double"), log1p("orders"), log1p(spend)]


def segment_clients(patterns: DataFrame, segments: int = NUM_SEGMENTS) -> DataFrame:
    """Label each client of ``client_purchase_patterns`` by k-means on standardized recency, log orders and log spend.

    Segments are numbered from the highest spend to the lowest. The clients are laid out by key alone before
    training, so the result depends neither on storage order nor on the size of the cluster.
    """
    clients = patterns.select("bk_customer_id", "recency_days", "orders", "revenue")
    moments = [
        struct(avg(value), stddev_pop(value), F.min(value) < F.max(value))
        for value in _features()
    ]
    count, *scales = clients.agg(F.count("*"), *moments).first()
    if not any(varies for _, _, varies in scales):
        return clients.withColumn("segment", lit(0))

    scaled = [
        (value - mean) / deviation if varies else lit(0.0)
        for value, (mean, deviation, varies) in zip(_features(), scales, strict=True)
    ]
    partitions = max(count // CLIENTS_PER_PARTITION, _MIN_PARTITIONS)
    laid_out = clients.repartition(partitions, "bk_customer_id").sortWithinPartitions(
        "bk_customer_id"
    )
    training = checkpoint(
        laid_out.withColumn("features", array_to_vector(array(*scaled)))
    )
    k_means = KMeans(
        k=segments,
        seed=_SEED,
        initSteps=_INIT_STEPS,
        maxIter=_MAX_ITERATIONS,
        tol=_TOLERANCE,
    )
    model = k_means.fit(training)

    spend = [centre[-1] for centre in model.clusterCenters()]
    by_spend = lit(sorted(range(len(spend)), key=lambda cluster: -spend[cluster]))
    segment = (array_position(by_spend, col("prediction")) - 1).cast("int")
    return model.transform(training).select(*clients.columns, segment.alias("segment"))
