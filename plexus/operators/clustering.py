"""k-means clustering of items by their item-by-user rating vectors.

MLlib's ``KMeans`` (k-means|| initialisation, distributed Lloyd iterations)
does the fitting. Its iteration cap can stop before the assignment is stable,
so the result is then refined by further Lloyd steps written as DataFrame
expressions until no item changes cluster: every item ends in the cluster
whose mean is nearest to it. The k centres are the only data brought to the
driver.
"""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def common_width(vectors: DataFrame) -> int | None:
    """The most common vector length (ties to the longer), or None when there is none."""
    row = (
        vectors.where(F.col("features").isNotNull())
        .groupBy(F.size("features").alias("width"))
        .count()
        .orderBy(F.desc("count"), F.desc("width"))
        .first()
    )
    return None if row is None else int(row.width)


def is_full_width(features: Column, width: int) -> Column:
    return features.isNotNull() & (F.size(features) == width) & F.forall(features, lambda x: x.isNotNull())


def valid_vectors(vectors: DataFrame, width: int = 40) -> DataFrame:
    """Rows whose vector holds exactly ``width`` non-null values."""
    return vectors.where(is_full_width(F.col("features"), width))


def _points(vectors: DataFrame, id_as_feature: bool) -> DataFrame:
    values = F.col("features")
    if id_as_feature:
        values = F.concat(F.array(F.col("movie_id").cast("double")), values)
    return vectors.select("movie_id", values.alias("point"))


def _nearest(point: Column, centres: list[tuple[int, list[float]]]) -> Column:
    """Label of the nearest centre (squared Euclidean; ties to the lower label)."""
    candidates = []
    for label, centre in centres:
        diff = F.zip_with(point, F.lit(centre), lambda a, b: (a - b) * (a - b))
        dist = F.aggregate(diff, F.lit(0.0), lambda acc, x: acc + x)
        candidates.append(F.struct(dist.alias("d"), F.lit(label).alias("label")))
    return candidates[0]["label"] if len(candidates) == 1 else F.least(*candidates)["label"]


def _means_of(assigned: DataFrame, label: str, dim: int) -> list[tuple[int, list[float]]]:
    sums = assigned.groupBy(label).agg(
        F.count("*").alias("n"), *[F.sum(F.col("point")[i]).alias(f"s{i}") for i in range(dim)]
    ).collect()
    return sorted((int(r[label]), [r[f"s{i}"] / r.n for i in range(dim)]) for r in sums)


def _step(points: DataFrame, centres, previous, dim: int):
    """One Lloyd step in one job: means of the assignment to ``centres``, and
    how many points that assignment moved away from ``previous``'s."""
    point = F.col("point")
    assigned = points.withColumn("cluster", _nearest(point, centres))
    moved = (_nearest(point, previous) != F.col("cluster")).cast("int") if previous else F.lit(0)
    sums = assigned.withColumn("moved", moved).groupBy("cluster").agg(
        F.count("*").alias("n"),
        F.sum("moved").alias("moved"),
        *[F.sum(F.col("point")[i]).alias(f"s{i}") for i in range(dim)],
    ).collect()
    means = sorted((int(r.cluster), [r[f"s{i}"] / r.n for i in range(dim)]) for r in sums)
    return means, sum(int(r.moved) for r in sums)


def _same_centres(means, centres, rel: float = 1e-9) -> bool:
    by_label = dict(centres)
    for label, mean in means:
        centre = by_label[label]
        scale = max(1.0, max(abs(x) for x in centre))
        if any(abs(a - b) > rel * scale for a, b in zip(mean, centre)):
            return False
    return True


def cluster_items(
    vectors: DataFrame,
    k: int = 10,
    seed: int = 1,
    id_as_feature: bool = False,
    max_iter: int = 300,
    max_refine: int = 100,
) -> DataFrame:
    """``movie_id, cluster``: k-means labels of valid item vectors.

    ``vectors`` must already be valid (see ``valid_vectors``). With
    ``id_as_feature`` the id is kept as the first coordinate. MLlib runs until
    its centres stop moving (tolerance 0) or ``max_iter``. One pass then checks
    that each centre is the mean of its points; if so the model's own
    assignment is final, otherwise Lloyd steps continue until no point moves;
    more than ``max_refine`` of them raise an error.
    """
    points = _points(vectors, id_as_feature).withColumn("vec", array_to_vector("point")).persist()
    try:
        model = KMeans(
            k=k, seed=seed, maxIter=max_iter, tol=0.0, featuresCol="vec", predictionCol="cluster"
        ).fit(points.select("vec"))
        centres = [(i, [float(x) for x in c]) for i, c in enumerate(model.clusterCenters())]
        dim = len(centres[0][1]) if centres else 0
        if _same_centres(_means_of(model.transform(points), "cluster", dim), centres):
            return model.transform(points).select("movie_id", F.col("cluster").cast("int").alias("cluster"))
        previous = None
        for _ in range(max_refine):
            # Each step starts again from the cached points, so the plan does
            # not grow with the number of steps.
            means, moved = _step(points, centres, previous, dim)
            if previous is not None and moved == 0:
                break
            previous, centres = centres, means
        else:
            raise RuntimeError(f"clusters still change after {max_refine} steps beyond the fit")
        return points.select("movie_id", _nearest(F.col("point"), centres).cast("int").alias("cluster"))
    finally:
        points.unpersist()


def cluster_examples(assignments: DataFrame, films: DataFrame, n: int = 5) -> DataFrame:
    """``cluster, movie_id, title, genres``: the n smallest ids per cluster found in the catalogue.

    The rank filter is planned as a per-partition group limit before the
    shuffle, so a large cluster sends only n rows per task.
    """
    w = Window.partitionBy("cluster").orderBy("movie_id")
    picked = assignments.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)
    return picked.join(films.select("movie_id", "title", "genres"), "movie_id").select(
        "cluster", "movie_id", "title", "genres"
    )

