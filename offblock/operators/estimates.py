"""Exploratory summaries of a large flight history, using sketches, samples and value counts."""

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    count,
    explode,
    expr,
    lit,
    pmod,
    spark_partition_id,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    when,
    xxhash64,
    zeroifnull,
)

from offblock.functions.draws import DEFAULT_SEED
from offblock.operators.airports import NUM_TOP_AIRPORTS, ROLES, top_airports
from offblock.operators.ranking import running_totals
from offblock.operators.sampling import DEV_FRACTION, in_dev_sample
from offblock.scratch import checkpoint_and_measure

# A frequent-items sketch of this size miscounts a code by at most 0.03% of all flights.
_TRACKED_CODES = 10_000
_SPARE_BUCKETS_PER_RANK = 64
# A theta sketch of 2^14 hashes is exact up to that many values and has a 0.8% error above that.
_LOG_SKETCH_ENTRIES = 14
_MERGE_GROUPS = 512

_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
_COUNTED_FEATURES = {
    "airline": ["airline"],
    "origin": ["origin"],
    "dest": ["dest"],
    "route": ["origin", "dest"],
}


def busiest_airports(flights: DataFrame, n: int = NUM_TOP_AIRPORTS) -> DataFrame:
    """Return the ``n`` busiest airport codes per role, using memory independent of cardinality.

    A sketch selects a bounded set of candidates, which are then counted exactly. Only the selection
    is approximate: a code whose count is within the sketch's error may be missed.
    """
    codes = flights.unpivot([], ROLES, "role", "code")
    candidates = _heavy_hitter_codes(flights, n).unionByName(_fallback_codes(codes, n))
    # Hash the join key to bound the broadcast size regardless of code length.
    digest = xxhash64("role", "code").alias("digest")
    counts = (
        codes.select("*", digest)
        .join(broadcast(candidates.select(digest)), "digest", "semi")
        .groupBy("role", "code")
        .agg(count("*").alias("flights"))
    )
    return top_airports(counts, n).withColumnRenamed("flights", "flights_estimate")


def category_cardinality(flights: DataFrame) -> DataFrame:
    """Estimate the number of distinct airlines, origins, destinations and directed routes."""
    features = list(_COUNTED_FEATURES)
    hashes = [
        xxhash64(*columns).alias(name) for name, columns in _COUNTED_FEATURES.items()
    ]
    sketches = _group_for_sketch_merge(flights.select(*hashes)).agg(
        count("*").alias("flights"),
        *(theta_sketch_agg(name, _LOG_SKETCH_ENTRIES).alias(name) for name in features),
    )
    estimates = [
        theta_sketch_estimate(theta_union_agg(name, _LOG_SKETCH_ENTRIES)).alias(name)
        for name in features
    ]
    return (
        sketches.agg(zeroifnull(F.sum("flights")).alias("flights"), *estimates)
        .unpivot("flights", features, "feature", "distinct_estimate")
        .select("feature", "flights", "distinct_estimate")
    )


def origin_delay_quantiles(flights: DataFrame) -> DataFrame:
    """Compute median and tail delay quantiles per origin from value counts.

    Delays are mostly whole minutes, so these counts are smaller than a quantile sketch of useful
    precision would be. They are also exact, and a hub's aggregation is spread across many tasks.
    """
    counts = checkpoint_and_measure(flights.groupBy("origin", "dep_delay").count())
    cumulative = running_totals(
        counts, ["dep_delay"], {"position": "count"}, by=["origin"]
    )
    cdf = col("position") / col("position_final")
    quantiles = [
        F.min(when(cdf >= probability, col("dep_delay"))).alias(name)
        for name, probability in _QUANTILES.items()
    ]
    return cumulative.groupBy("origin").agg(F.sum("count").alias("flights"), *quantiles)


def sampled_origin_delay(
    flights: DataFrame,
    key: str,
    fraction: float = DEV_FRACTION,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Estimate each origin's mean delay from the development sample; null if it has no samples."""
    sampled_delay = when(in_dev_sample(key, fraction, seed), col("dep_delay"))
    return flights.groupBy("origin").agg(
        count(sampled_delay).alias("sampled_flights"),
        avg(sampled_delay).alias("mean_estimate"),
    )


def _group_for_sketch_merge(df: DataFrame) -> GroupedData:
    """Group whole input partitions, so that no single task has to merge every task's sketch."""
    return df.withColumn("_group", spark_partition_id() % _MERGE_GROUPS).groupBy(
        "_group"
    )


def _heavy_hitter_codes(flights: DataFrame, n: int) -> DataFrame:
    """Return codes from a fixed-size sketch: all if they fit, else those above its error bound."""
    size = max(n, _TRACKED_CODES)
    sketches = _group_for_sketch_merge(flights.select(*ROLES)).agg(
        *(
            expr(f"approx_top_k_accumulate({role}, {size})").alias(role)
            for role in ROLES
        )
    )
    top_k = expr(f"approx_top_k_estimate(approx_top_k_combine(sketch, {size}), {size})")
    by_role = sketches.unpivot([], ROLES, "role", "sketch").groupBy("role")
    heavy_hitters = by_role.agg(top_k.alias("listed"))
    return heavy_hitters.select("role", explode("listed.item").alias("code"))


def _fallback_codes(codes: DataFrame, n: int) -> DataFrame:
    """Pick one code from each of a fixed set of hash buckets, for ranks with no heavy hitter."""
    bucket = pmod(xxhash64("code"), lit(n * _SPARE_BUCKETS_PER_RANK))
    return (
        codes.groupBy("role", bucket)
        .agg(F.min("code").alias("code"))
        .select("role", "code")
    )
