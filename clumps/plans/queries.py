"""Named analyses over a folder of point tables.

Each function takes a Spark session and the folder holding the Parquet
tables (``xy_points``, ``point_tags``, ``center_sets``, ``point_lines``,
``label_lines``, ``orders``, ``embeddings``) and returns a DataFrame.
Parameters default to those of the original clustering programs: k = 5,
5 representatives, shrink factor 0.2, CURE sample 0.002, hybrid with 25
k-means centres merged to 5, sweeps over k = 2..10 on a 1% sample, seed 1.

"Usable points" are rows of the point table with finite x and y, one per
point_id. Samples are hash samples: a point is kept when the first 8 hex
digits of md5('<seed>:<point_id>') fall below ``fraction * 2^32``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clumps.operators import evaluation as ev
from clumps.operators.assign import all_distances, assign_nearest, driver_model
from clumps.operators.kmeans import (
    centres_table,
    fit_kmeans,
    fit_kmeans_groups,
    hash_start,
    lloyd,
    mllib_kmeans,
    mllib_parallel_seeding,
    model_frame,
    single_model,
)
from clumps.operators.linkage import single_linkage, single_linkage_multi, spanning_tree
from clumps.operators.merge import closest_pair as closest_pair_op
from clumps.operators.merge import merge_centers as merge_centers_op
from clumps.operators.merge import merge_history as merge_history_op
from clumps.operators.merge import pairwise_distances as pairwise_distances_op
from clumps.operators.merge import relabel, survivors
from clumps.operators.representatives import (
    distance_to_representatives as distance_to_reps_op,
    farthest_points,
    scatter,
    seed_representatives as seed_reps_op,
    shrink,
)
from clumps.operators.sample import sample_points as sample_op
from clumps.operators.stats import cluster_report, centroids
from clumps.plans.cure import fit_cure
from clumps.session import broadcast_rows, persist, reliable_checkpoint, scratch_path
from clumps.sources import point_files as pf
from clumps.sources.tables import (
    current_tags,
    labelled_by_tagger,
    load_center_set,
    load_usable_points,
    planted_points,
    price_date_points,
    read_table,
    usable,
    usable_centers,
    vector_points,
)

K = 5
N_REPS = 5
ALPHA = 0.2
CURE_FRACTION = 0.002
SEED = 1
SWEEP_FRACTION = 0.01
SWEEP_KS = tuple(range(2, 11))
OVERSEGMENT = 5
HYBRID_MAX_ITER = 1000


# ---------------------------------------------------------------- CURE


def _cure_on_points(spark: SparkSession, folder: str):
    pts = load_usable_points(spark, folder, ())
    model = fit_cure(pts, K, N_REPS, ALPHA, CURE_FRACTION, SEED)
    return pts, model


def cure_labels(spark: SparkSession, folder: str) -> DataFrame:
    """CURE fitted on the hash sample; every usable point labelled with its cluster."""
    pts, model = _cure_on_points(spark, folder)
    return model.transform(pts).select("point_id", "cluster")


def cure_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per CURE cluster: size, centroid and squared error (the CURE program's printout)."""
    pts, model = _cure_on_points(spark, folder)
    return model.report(pts).select("cluster", "size", "x", "y", "sse")


def cure_model(spark: SparkSession, folder: str) -> DataFrame:
    """The moved representatives of a CURE fit, saved as a table for later labelling jobs."""
    _, model = _cure_on_points(spark, folder)
    path = scratch_path(spark, "cure-model")
    model.save(path)
    return spark.read.parquet(path).select("cluster", "rank", "point_id", "x", "y")


def cure_by_dataset(spark: SparkSession, folder: str) -> DataFrame:
    """CURE fitted and applied separately within every data set, all data sets at once."""
    pts = load_usable_points(spark, folder, ("dataset",)).filter(F.col("dataset").isNotNull())
    model = fit_cure(pts, K, N_REPS, ALPHA, 0.02, SEED, by=("dataset",))
    return model.transform(pts).select("point_id", "dataset", "cluster")


def cure_report_planted(spark: SparkSession, folder: str) -> DataFrame:
    """CURE report on five planted blobs derived from orders (known answer: one cluster per blob)."""
    orders = read_table(spark, folder, "orders")
    pts = planted_points(orders)
    n = orders.count()
    fraction = {1_500: 0.05, 15_000: 0.01, 150_000: 0.002}.get(n, 0.002)
    model = fit_cure(pts, K, N_REPS, ALPHA, fraction, SEED)
    return model.report(pts).select("cluster", "size", "x", "y", "sse")


def cure_labels_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """CURE on 64-dimensional embeddings (any fixed dimension works)."""
    pts, coords = vector_points(read_table(spark, folder, "embeddings"))
    model = fit_cure(pts, K, N_REPS, ALPHA, 0.2, SEED, coords=coords)
    return model.transform(pts).select(F.col("point_id").alias("vec_id"), "cluster")


# -------------------------------------------------------------- hybrid


# -------------------------------------------------------------- k-means


def _sized(spark, pts: DataFrame, centres: list, coords=("x", "y")) -> DataFrame:
    table = centres_table(spark, centres, coords)
    sizes = assign_nearest(pts, table, coords).groupBy("center_id").agg(F.count(F.lit(1)).alias("size"))
    return table.join(sizes, "center_id", "left").select(
        "center_id", *coords, F.coalesce("size", F.lit(0)).cast("bigint").alias("size")
    )


def kmeans_centers(spark: SparkSession, folder: str) -> DataFrame:
    """Deterministic k-means (hash start, 20 rounds, tol 1e-4): centres and their sizes."""
    pts = persist(load_usable_points(spark, folder, ()))
    centres = single_model(fit_kmeans(pts, K, 20, 1e-4, SEED))
    return _sized(spark, pts, centres)


def kmeans_centers_parallel_init(spark: SparkSession, folder: str) -> DataFrame:
    """MLlib k-means with its parallel k-means++ start and seed 1: centres and their sizes."""
    pts = persist(load_usable_points(spark, folder, ()))
    centres = mllib_kmeans(pts, K, "k-means||", 20, 1e-4, SEED)
    return _sized(spark, pts, centres)


def kmeans_parallel_seeding(spark: SparkSession, folder: str) -> DataFrame:
    """The k starting centres chosen by scalable k-means++ (k-means||) over all usable points."""
    pts = load_usable_points(spark, folder, ())
    return centres_table(spark, mllib_parallel_seeding(pts, K, SEED))


def _sweep_models(sample: DataFrame, ks, coords=("x", "y"), max_iter=20, tol=1e-4) -> dict:
    """Fit every k of a sweep at once on one sample.

    A k beyond the number of sampled points starts from all of them, so no k is lost.
    """
    start_points = hash_start(sample, max(ks), SEED, coords=coords)
    if not start_points:
        raise ValueError(f"the sample for k={min(ks)}..{max(ks)} has no points")
    first = single_model(start_points)
    return lloyd(sample, {(k,): first[:k] for k in ks}, max_iter, tol, by=("k",), coords=coords)


def kmeans_by_dataset(spark: SparkSession, folder: str) -> DataFrame:
    """A separate deterministic k-means per data set, all fitted in the same rounds."""
    pts = persist(load_usable_points(spark, folder, ("dataset",)).filter(F.col("dataset").isNotNull()))
    table = fit_kmeans_groups(pts, K, ("dataset",), 20, 1e-4, SEED)
    assigned = assign_nearest(pts, table, by=("dataset",))
    sizes = assigned.groupBy("dataset", "center_id").agg(F.count(F.lit(1)).alias("size"))
    costs = assigned.groupBy("dataset").agg(F.sum("d2").alias("cost"))
    return table.join(sizes, ["dataset", "center_id"], "left").join(costs, "dataset", "left").select(
        "dataset", "center_id", "x", "y", F.coalesce("size", F.lit(0)).cast("bigint").alias("size"), "cost"
    )


def silhouette_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """Mean squared-Euclidean silhouette and cost of the sweep's k-means fits, k = 2..10."""
    sample = persist(sample_op(load_usable_points(spark, folder, ()), SWEEP_FRACTION, SEED))
    models = _sweep_models(sample, SWEEP_KS)
    centres = model_frame(spark, models, ("k",), {"k": "int"})
    every_k = F.explode(F.array(*[F.lit(k) for k in SWEEP_KS])).alias("k")
    assigned = persist(assign_nearest(sample.select("point_id", "x", "y", every_k), centres, by=("k",)))
    sil = ev.silhouette_values(assigned, "center_id", by=("k",)).groupBy("k").agg(F.avg("silhouette").alias("silhouette"))
    cost = assigned.groupBy("k").agg(F.sum("d2").alias("cost"))
    return sil.join(cost, "k").select("k", "silhouette", "cost")


# ------------------------------------------------------ single linkage


def _sampled(spark, folder, columns=()):
    return sample_op(load_usable_points(spark, folder, columns), SWEEP_FRACTION, SEED)


def single_linkage_query(spark: SparkSession, folder: str) -> DataFrame:
    """Distributed single linkage of the 1% hash sample, cut at k = 5."""
    return single_linkage(_sampled(spark, folder), K).select("point_id", "cluster")


def single_linkage_by_group(spark: SparkSession, folder: str) -> DataFrame:
    """Single linkage of each data set's sampled points on its own, k = 5 per data set."""
    pts = _sampled(spark, folder, ("dataset",)).filter(F.col("dataset").isNotNull())
    return single_linkage(pts, K, by=("dataset",)).select("point_id", "dataset", "cluster")


def mst_edges(spark: SparkSession, folder: str) -> DataFrame:
    """Euclidean minimum spanning tree of the 1% sample, edges ranked from the heaviest."""
    return spanning_tree(_sampled(spark, folder)).select("src", "dst", "d2", "rank")


def single_linkage_by_priority(spark: SparkSession, folder: str) -> DataFrame:
    """Single linkage of all orders by price and date, separately per order priority."""
    orders = read_table(spark, folder, "orders").filter(F.col("o_orderpriority").isNotNull())
    pts = price_date_points(orders, ("o_orderpriority",))
    labels = single_linkage(pts, K, by=("o_orderpriority",))
    return labels.select(F.col("point_id").alias("o_orderkey"), "o_orderpriority", "cluster")


# ------------------------------------------------------------ centres


def _centre_sets(spark, folder) -> DataFrame:
    return usable_centers(read_table(spark, folder, "center_sets"))


def pairwise_distances(spark: SparkSession, folder: str) -> DataFrame:
    """Distance between every two centres of each centre set."""
    return pairwise_distances_op(_centre_sets(spark, folder), by=("set_name",))


def closest_pair(spark: SparkSession, folder: str) -> DataFrame:
    """The closest two centres of each centre set."""
    return closest_pair_op(_centre_sets(spark, folder), by=("set_name",))


def merge_centers(spark: SparkSession, folder: str) -> DataFrame:
    """Each centre set merged down to 5 centres by unweighted-midpoint merges."""
    return merge_centers_op(_centre_sets(spark, folder), K, by=("set_name",)).select(
        "set_name", "center_id", "x", "y", "absorbed"
    )


def merge_history(spark: SparkSession, folder: str) -> DataFrame:
    """The ordered merges made when each centre set is merged down to 5."""
    return merge_history_op(_centre_sets(spark, folder), K, by=("set_name",))


def relabel_merged(spark: SparkSession, folder: str, set_name: str = "grid25") -> DataFrame:
    """Nearest centre of a set, rewritten to the centre that survives merging the set to 5."""
    pts = load_usable_points(spark, folder, ())
    centres = load_center_set(spark, folder, set_name)
    near = assign_nearest(pts, centres).withColumnRenamed("center_id", "nearest")
    mapping = survivors(centres, K)
    return relabel(near, mapping, "nearest", "cluster").select("point_id", "nearest", "cluster")


def assign_nearest_center(spark: SparkSession, folder: str, set_name: str = "grid25") -> DataFrame:
    """Every usable point's nearest centre of a set and the squared distance to it."""
    pts = load_usable_points(spark, folder, ())
    return assign_nearest(pts, load_center_set(spark, folder, set_name)).select("point_id", "center_id", "d2")


def point_center_distances(spark: SparkSession, folder: str, set_name: str = "grid25") -> DataFrame:
    """Distance and squared distance from every usable point to every centre of a set."""
    pts = load_usable_points(spark, folder, ())
    return all_distances(pts, load_center_set(spark, folder, set_name))


def nearest_center_counts(spark: SparkSession, folder: str, set_name: str = "main6") -> DataFrame:
    """Points, squared error and mean of the points nearest to each centre of a set."""
    pts = load_usable_points(spark, folder, ())
    centres = load_center_set(spark, folder, set_name)
    assigned = assign_nearest(pts, centres)
    stats = assigned.groupBy("center_id").agg(
        F.count(F.lit(1)).alias("points"), F.sum("d2").alias("sse"), F.avg("x").alias("x"), F.avg("y").alias("y")
    )
    return centres.select("center_id").join(stats, "center_id", "left").select(
        "center_id",
        F.coalesce("points", F.lit(0)).cast("bigint").alias("points"),
        F.coalesce("sse", F.lit(0.0)).alias("sse"),
        "x",
        "y",
    )


# ------------------------------------------------- tagged clusterings


def _truth(spark, folder, tagger="truth"):
    return labelled_by_tagger(spark, folder, tagger)


def seed_representatives(spark: SparkSession, folder: str) -> DataFrame:
    """First representative of every truth cluster: its member with the largest point_id."""
    return seed_reps_op(_truth(spark, folder)).select("cluster", "point_id", "x", "y")


def farthest_point(spark: SparkSession, folder: str) -> DataFrame:
    """Per truth cluster, the member farthest from the first representative."""
    labelled = persist(_truth(spark, folder))
    seeds = seed_reps_op(labelled)
    return farthest_points(labelled, seeds).select("cluster", "point_id", "x", "y", "distance")


def scattered_representatives(spark: SparkSession, folder: str) -> DataFrame:
    """Up to 5 farthest-first representatives per truth cluster."""
    labelled = persist(_truth(spark, folder))
    return scatter(labelled, N_REPS).select("cluster", "rank", "point_id", "x", "y", "distance")


def shrink_representatives(spark: SparkSession, folder: str) -> DataFrame:
    """The scattered representatives moved 20% of the way toward their mean."""
    labelled = persist(_truth(spark, folder))
    return shrink(scatter(labelled, N_REPS), ALPHA).select("cluster", "rank", "point_id", "x", "y")


def distance_to_representatives(spark: SparkSession, folder: str) -> DataFrame:
    """Each truth-labelled point's distance to the nearest representative of its own cluster."""
    labelled = persist(_truth(spark, folder))
    reps = scatter(labelled, N_REPS)
    return distance_to_reps_op(labelled, reps).select("point_id", "cluster", "distance")


def assign_nearest_representative(spark: SparkSession, folder: str) -> DataFrame:
    """Every usable point labelled with the cluster of its nearest shrunk representative."""
    labelled = persist(_truth(spark, folder))
    reps = shrink(scatter(labelled, N_REPS), ALPHA).withColumn("_rep", F.col("cluster"))
    pts = load_usable_points(spark, folder, ())
    return assign_nearest(pts, reps, ("x", "y"), "_rep", "cluster").select("point_id", "cluster", "d2")


def cluster_centroids(spark: SparkSession, folder: str) -> DataFrame:
    """Size and mean of every truth cluster."""
    return centroids(_truth(spark, folder)).select("cluster", "size", "x", "y")


def cluster_report_given_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Per truth cluster: size, centroid and squared error to the centroid."""
    return cluster_report(_truth(spark, folder)).select("cluster", "size", "x", "y", "sse")


def _all_taggers(spark, folder) -> DataFrame:
    pts = load_usable_points(spark, folder, ())
    tags = current_tags(read_table(spark, folder, "point_tags")).filter(F.col("cluster").isNotNull())
    return pts.join(tags.select("point_id", "tagger", "cluster"), "point_id")


def sse_to_centroids(spark: SparkSession, folder: str) -> DataFrame:
    """Within-cluster squared error of each tagger's current labelling."""
    report = cluster_report(_all_taggers(spark, folder), by=("tagger",))
    return report.groupBy("tagger").agg(
        F.count(F.lit(1)).alias("clusters"), F.sum("size").alias("points"), F.sum("sse").alias("sse")
    )


def silhouette_by_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Mean squared-Euclidean silhouette of each tagger's current labelling."""
    return ev.mean_silhouette(_all_taggers(spark, folder), "cluster", by=("tagger",)).select(
        "tagger", "points", "clusters", "silhouette"
    )


def label_agreement(spark: SparkSession, folder: str, tagger_a: str = "truth", tagger_b: str = "analyst-7") -> DataFrame:
    """Contingency table of two taggers' current labels over the usable points."""
    pts = load_usable_points(spark, folder, ())
    tags = read_table(spark, folder, "point_tags")
    a = current_tags(tags, tagger_a).filter(F.col("cluster").isNotNull()).select("point_id", F.col("cluster").alias("cluster_a"))
    b = current_tags(tags, tagger_b).filter(F.col("cluster").isNotNull()).select("point_id", F.col("cluster").alias("cluster_b"))
    both = pts.select("point_id").join(a, "point_id").join(b, "point_id")
    return ev.contingency(both, "cluster_a", "cluster_b")


def adjusted_rand_index(spark: SparkSession, folder: str) -> DataFrame:
    """Adjusted Rand index of CURE against the truth tags, per data set and overall."""
    pts = load_usable_points(spark, folder, ("dataset",))
    model = fit_cure(pts, K, N_REPS, ALPHA, CURE_FRACTION, SEED)
    truth = current_tags(read_table(spark, folder, "point_tags"), "truth").filter(F.col("cluster").isNotNull())
    labelled = model.transform(pts).join(truth.select("point_id", F.col("cluster").alias("truth")), "point_id")
    table = persist(ev.contingency(labelled, "cluster", "truth", by=("dataset",)))
    per_ds = ev.adjusted_rand_index(table, "cluster", "truth", by=("dataset",)).withColumnRenamed("dataset", "scope")
    overall_table = table.groupBy("cluster", "truth").agg(F.sum("points").alias("points"))
    overall = ev.adjusted_rand_index(overall_table, "cluster", "truth").select(F.lit("all").alias("scope"), "points", "ari")
    return per_ds.select("scope", "points", "ari").unionByName(overall)


def cluster_purity(spark: SparkSession, folder: str) -> DataFrame:
    """Dominant truth label of every CURE cluster and the share of points carrying it."""
    pts, model = _cure_on_points(spark, folder)
    truth = current_tags(read_table(spark, folder, "point_tags"), "truth").filter(F.col("cluster").isNotNull())
    labelled = model.transform(pts).join(truth.select("point_id", F.col("cluster").alias("truth")), "point_id")
    return ev.purity(labelled, "cluster", "truth")


# ------------------------------------------------------ points and tags


def sample_points(spark: SparkSession, folder: str) -> DataFrame:
    """Reproducible 0.2% hash sample of the usable points."""
    pts = load_usable_points(spark, folder, ("dataset",))
    return sample_op(pts, CURE_FRACTION, SEED).select("point_id", "dataset", "x", "y")


def assemble_features(spark: SparkSession, folder: str) -> DataFrame:
    """One feature array [x, y] per point, with a flag for finite coordinates."""
    xy = read_table(spark, folder, "xy_points")
    one = xy.dropDuplicates(["point_id"])
    return one.select(
        "point_id", "dataset", "captured_at", F.array("x", "y").alias("features"), F.coalesce(usable(one), F.lit(False)).alias("usable")
    )


def current_point_tags(spark: SparkSession, folder: str) -> DataFrame:
    """Current tag per point and tagger, for points present in the point table; merged into a table of current tags."""
    from clumps.streaming.jobs import merge_tag_events

    known = read_table(spark, folder, "xy_points").select("point_id").distinct()
    events = read_table(spark, folder, "point_tags").join(known, "point_id", "left_semi")
    return merge_tag_events(events, scratch_path(spark, "current-tags"), load=0)


def coordinate_multiplicity(spark: SparkSession, folder: str) -> DataFrame:
    """Exact coordinate pairs that occur more than once among a data set's usable points."""
    pts = load_usable_points(spark, folder, ("dataset",))
    zero = F.lit(0.0)
    norm_x = F.when(F.col("x") == zero, zero).otherwise(F.col("x"))
    norm_y = F.when(F.col("y") == zero, zero).otherwise(F.col("y"))
    grouped = pts.groupBy("dataset", norm_x.alias("x"), norm_y.alias("y")).agg(
        F.count(F.lit(1)).alias("points"), F.min("point_id").alias("first_point_id")
    )
    return grouped.filter(F.col("points") > 1)


# ---------------------------------------------------------- point files


def _lines(spark, folder) -> DataFrame:
    return read_table(spark, folder, "point_lines")


def read_points(spark: SparkSession, folder: str) -> DataFrame:
    """Typed points of the current point files, written as a table and read back."""
    pts = pf.read_points(_lines(spark, folder))
    path = scratch_path(spark, "points")
    pts.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path).select("point_id", "file_path", "line_no", "x", "y")


def quarantine_bad_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every bad line of the current point files with its reason."""
    return pf.quarantine(_lines(spark, folder))


def validate_point_files(spark: SparkSession, folder: str) -> DataFrame:
    """Per current point file: line counts by kind and whether a strict read fails."""
    return pf.validate_files(_lines(spark, folder))


def late_point_files(spark: SparkSession, folder: str) -> DataFrame:
    """Point file versions modified more than two days after their date folder."""
    return pf.late_files(_lines(spark, folder))


def read_labeled_points(spark: SparkSession, folder: str) -> DataFrame:
    """Good lines of the labelled-point files as x, y, cluster."""
    return pf.read_labeled_lines(read_table(spark, folder, "label_lines")).select("file_path", "line_no", "x", "y", "cluster")


def labeled_points_roundtrip(spark: SparkSession, folder: str) -> DataFrame:
    """Truth-tagged points written as x,y,label text files and read back."""
    labelled = _truth(spark, folder)
    path = scratch_path(spark, "labelled-text")
    pf.write_labeled(labelled, path)
    return pf.read_labeled(spark, path).select("x", "y", "cluster")


def label_file_centroids(spark: SparkSession, folder: str) -> DataFrame:
    """Centroid, size and squared error of every (run, label) cluster of earlier runs' files."""
    parsed = pf.read_labeled_lines(read_table(spark, folder, "label_lines"))
    runs = parsed.withColumn("run", F.get(F.split("file_path", "/"), 1))
    return cluster_report(runs, "cluster", by=("run",)).select("run", "cluster", "size", "x", "y", "sse")


# ---------------------------------------------------------- approximate


def distance_quantiles_approx(spark: SparkSession, folder: str, set_name: str = "grid25") -> DataFrame:
    """Approximate 50/90/99% quantiles of point-to-nearest-centre distances, per centre."""
    pts = load_usable_points(spark, folder, ())
    assigned = assign_nearest(pts, load_center_set(spark, folder, set_name)).withColumn("distance", F.sqrt("d2"))
    q = F.percentile_approx("distance", [0.5, 0.9, 0.99], 10000)
    return assigned.groupBy("center_id").agg(F.count(F.lit(1)).alias("points"), q.alias("_q")).select(
        "center_id", "points", F.col("_q")[0].alias("q50"), F.col("_q")[1].alias("q90"), F.col("_q")[2].alias("q99")
    )


def distinct_coordinates_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate number of distinct coordinate pairs per data set (HyperLogLog++)."""
    pts = load_usable_points(spark, folder, ("dataset",))
    zero = F.lit(0.0)
    key = F.struct(
        F.when(F.col("x") == zero, zero).otherwise(F.col("x")), F.when(F.col("y") == zero, zero).otherwise(F.col("y"))
    )
    agg = pts.groupBy("dataset").agg(F.count(F.lit(1)).alias("points"), F.approx_count_distinct(key, 0.01).alias("_d"))
    return agg.select("dataset", "points", F.least(F.col("_d"), F.col("points")).cast("double").alias("distinct_xy"))


def cluster_sizes_from_sample(spark: SparkSession, folder: str, set_name: str = "grid25") -> DataFrame:
    """Nearest-centre cluster sizes estimated from the 1% hash sample."""
    sample = _sampled(spark, folder)
    assigned = assign_nearest(sample, load_center_set(spark, folder, set_name))
    return assigned.groupBy("center_id").agg(F.count(F.lit(1)).alias("sampled")).withColumn(
        "estimate", F.col("sampled") / F.lit(SWEEP_FRACTION)
    )


# ------------------------------------------------------ whole programs


# --------------------------------------------------------- comparisons


def _points_by_dataset(spark: SparkSession, folder: str, *columns: str) -> DataFrame:
    return persist(load_usable_points(spark, folder, ("dataset", *columns)).filter(F.col("dataset").isNotNull()))


# ------------------------------------------------------------ streams


def _stream_dirs(spark, name):
    root = scratch_path(spark, name)
    return f"{root}/out", f"{root}/checkpoint"


def _centre_rows(spark, folder, set_name):
    rows = load_center_set(spark, folder, set_name).collect()
    return [(int(r["center_id"]), [float(r["x"]), float(r["y"])]) for r in rows]


def label_points_stream(spark: SparkSession, folder: str, set_name: str = "main6") -> DataFrame:
    """Points streamed in and labelled once each with their nearest centre of a fixed set."""
    from clumps.streaming import jobs

    out, ckpt = _stream_dirs(spark, "label-points")
    jobs.run_to_end(jobs.label_points(jobs.stream_table(spark, folder, "xy_points"), _centre_rows(spark, folder, set_name), out, ckpt))
    return spark.read.parquet(out)


def hourly_cluster_load_stream(spark: SparkSession, folder: str, set_name: str = "main6") -> DataFrame:
    """Streamed points counted per capture hour and nearest centre, late rows included."""
    from clumps.streaming import jobs

    out, ckpt = _stream_dirs(spark, "hourly-load")
    jobs.run_to_end(jobs.hourly_cluster_load(jobs.stream_table(spark, folder, "xy_points"), _centre_rows(spark, folder, set_name), out, ckpt))
    return jobs.read_hourly_load(spark, out)


def running_centroids_stream(spark: SparkSession, folder: str, set_name: str = "grid25") -> DataFrame:
    """Per-centre counts, means and squared error of streamed points, kept as state."""
    from clumps.streaming import jobs

    out, ckpt = _stream_dirs(spark, "running-centroids")
    jobs.run_to_end(jobs.running_centroids(jobs.stream_table(spark, folder, "xy_points"), _centre_rows(spark, folder, set_name), out, ckpt))
    return jobs.read_latest_epoch(spark, out).select("center_id", "points", "x", "y", "sse")


def tags_upsert_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Tag events streamed into a current-tags table keyed by point and tagger."""
    from clumps.streaming import jobs

    out, ckpt = _stream_dirs(spark, "tags")
    jobs.run_to_end(jobs.upsert_tags(jobs.stream_table(spark, folder, "point_tags"), out, ckpt))
    return jobs.read_current_tags(spark, out)


def ingest_point_files_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Point-file lines streamed into a typed point table; re-delivered files replace older versions."""
    from clumps.streaming import jobs

    out, ckpt = _stream_dirs(spark, "ingest")
    jobs.run_to_end(jobs.ingest_lines(jobs.stream_table(spark, folder, "point_lines"), out, ckpt))
    return jobs.current_points(spark, out)


def label_files_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Streamed point-file lines labelled with CURE representatives fitted once on the point table."""
    from clumps.streaming import jobs

    _, model = _cure_on_points(spark, folder)
    model_path = scratch_path(spark, "cure-model")
    model.save(model_path)
    reps = [(int(r["cluster"]), [float(r["x"]), float(r["y"])]) for r in spark.read.parquet(model_path).collect()]
    out, ckpt = _stream_dirs(spark, "label-files")
    jobs.run_to_end(jobs.ingest_lines(jobs.stream_table(spark, folder, "point_lines"), out, ckpt, reps=reps))
    return jobs.current_lines(spark, out).filter(F.col("kind") == "good").select("file_path", "line_no", "cluster")


# ------------------------------------------------------ added analyses


def cure_report_by_dataset(spark: SparkSession, folder: str) -> DataFrame:
    """Per data set and CURE cluster (fitted within the data set): size, centroid, squared error."""
    pts = load_usable_points(spark, folder, ("dataset",)).filter(F.col("dataset").isNotNull())
    model = fit_cure(pts, K, N_REPS, ALPHA, 0.02, SEED, by=("dataset",))
    labelled = model.transform(pts).filter(F.col("cluster").isNotNull())
    return cluster_report(labelled, "cluster", by=("dataset",)).select("dataset", "cluster", "size", "x", "y", "sse")


def mst_edges_by_dataset(spark: SparkSession, folder: str) -> DataFrame:
    """Minimum spanning tree of each data set's 1% hash sample, edges ranked from the heaviest."""
    pts = _sampled(spark, folder, ("dataset",)).filter(F.col("dataset").isNotNull())
    return spanning_tree(pts, by=("dataset",)).select("dataset", "src", "dst", "d2", "rank")
