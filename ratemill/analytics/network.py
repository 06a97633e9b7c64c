"""Graph analytics on currency quotes: shortest conversion routes, pegged blocs and arbitrage cycles."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ratemill.domain import HOME_BASE, PAIR_COLUMNS
from ratemill.models.series import read_series, with_previous_rate
from ratemill.operators.graphs import breadth_first_search, connected_components
from ratemill.operators.skew import salted_join
from ratemill.sources.scratch import materialize


def build_conversion_edges(series: DataFrame) -> DataFrame:
    """Expand each quote into a forward edge that multiplies by the rate and a lower-priority reverse edge that divides."""
    forward_edge = "base_currency, target_currency, exchange_rate, 1D, 0"
    reverse_edge = "target_currency, base_currency, 1D, exchange_rate, 1"
    return series.selectExpr(
        "rate_date",
        f"stack(2, {forward_edge}, {reverse_edge}) AS (src, dst, multiplier, divisor, preference)",
    )


def find_shortest_routes(series: DataFrame, origin: str) -> DataFrame:
    """For each date and currency, find the route from `origin` with the fewest hops and its implied conversion rate."""
    routes = breadth_first_search(
        build_conversion_edges(materialize(series.drop("loaded_at"))),
        ["rate_date"],
        origin,
    )
    column_mapping = {
        "node": "currency_code",
        "via": "via_currency",
        "amount": f"units_per_{origin.lower()}",
    }
    return routes.withColumnsRenamed(column_mapping)


def find_pegged_blocs(
    series: DataFrame, min_moves: int = 20, min_flat_ratio: Fraction = Fraction(9, 10)
) -> DataFrame:
    """Group currencies into blocs, the connected components of the graph of pegged pairs.

    A pair is pegged if it has at least `min_moves` moves and at least `min_flat_ratio` of them leave the rate unchanged.
    """
    move_counts = with_previous_rate(
        series.filter("base_currency <> target_currency")
    ).groupBy(*PAIR_COLUMNS)
    move_counts = move_counts.agg(
        F.count("previous_rate").alias("moves"),
        F.count_if(F.col("exchange_rate") == F.col("previous_rate")).alias("flat"),
    )
    is_mostly_flat = (
        F.col("flat") * min_flat_ratio.denominator
        >= F.col("moves") * min_flat_ratio.numerator
    )
    pegged_pairs = move_counts.filter((F.col("moves") >= min_moves) & is_mostly_flat)
    edges = materialize(
        pegged_pairs.select(
            F.least(*PAIR_COLUMNS).alias("src"), F.greatest(*PAIR_COLUMNS).alias("dst")
        ).distinct()
    )

    components = connected_components(edges)
    bloc_sizes = components.groupBy("component").agg(F.count("*").alias("bloc_size"))
    degrees = (
        edges.selectExpr("explode(array(src, dst)) AS node")
        .groupBy("node")
        .agg(F.count("*").alias("direct_pegs"))
    )
    bloc_members = salted_join(components, bloc_sizes, ["component"], ["node"]).join(
        degrees, "node"
    )
    return bloc_members.selectExpr(
        "node AS currency_code", "component AS bloc_id", "bloc_size", "direct_pegs"
    )


def find_best_round_trips(series: DataFrame, origin: str) -> DataFrame:
    """For each date, find the best gain factor on `origin` over round trips of exactly 3, 4 and 5 conversions.

    Uses a meet-in-the-middle search instead of enumerating cycles, keeping only the best outbound and inbound factor
    per currency and hop count. This takes two joins with the edges, regardless of the degree of hub currencies.
    The halves of a five-hop trip meet at the base currency of the middle quote, whichever direction it is traversed in.
    The third hop therefore only follows target-to-base edges, so partial aggregation combines most of its rows before
    the shuffle.
    """
    edges = build_conversion_edges(
        materialize(series.filter("base_currency <> target_currency").drop("loaded_at"))
    )

    def aggregate_best_factors(paths: DataFrame, *extra_aggs: Column) -> DataFrame:
        outbound = F.expr("max(there * multiplier / divisor)")
        inbound = F.expr("max(back * divisor / multiplier)")
        grouped = paths.groupBy(F.col("dst").alias("src"), "rate_date")
        return grouped.agg(outbound.alias("there"), inbound.alias("back"), *extra_aggs)

    one_hop = materialize(
        aggregate_best_factors(
            edges.filter(F.col("src") == origin).selectExpr(
                "*", "1D AS there", "1D AS back"
            )
        )
    )
    direct_paths = one_hop.selectExpr(
        "rate_date", "src AS dst", "there AS there_in_one"
    )
    paths = salted_join(edges, one_hop, ["src", "rate_date"], ["dst"]).unionByName(
        direct_paths, allowMissingColumns=True
    )
    two_hop = materialize(
        aggregate_best_factors(
            paths, F.max("there_in_one").alias("there_in_one")
        ).filter("there IS NOT NULL")
    )
    three_hop = aggregate_best_factors(
        salted_join(
            edges.filter("preference = 1"), two_hop, ["src", "rate_date"], ["dst"]
        )
    )
    three_hop = three_hop.withColumnsRenamed(
        {"there": "there_in_three", "back": "back_in_three"}
    )
    short_trips = two_hop.selectExpr(
        "rate_date",
        "stack(2, 3, there_in_one, back, 4, there, back) AS (legs, outward, home)",
    )
    long_trips = two_hop.join(three_hop, ["src", "rate_date"]).selectExpr(
        "rate_date",
        "stack(2, 5, there_in_three, back, 5, there, back_in_three) AS (legs, outward, home)",
    )
    trips = (
        short_trips.union(long_trips)
        .dropna(subset="outward")
        .groupBy("rate_date", "legs")
    )
    return trips.agg(F.expr("max(outward * home) AS best_factor"))


def conversion_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price every currency in `data_dir` against EUR on each date, or mark it as unreachable."""
    return find_shortest_routes(read_series(spark, data_dir), HOME_BASE)


def peg_blocs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the blocs of pegged currencies in `data_dir`."""
    return find_pegged_blocs(read_series(spark, data_dir))


def arbitrage_round_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the best EUR round-trip gain factors for each date in `data_dir`. Consistent quotes give a factor of 1."""
    return find_best_round_trips(read_series(spark, data_dir), HOME_BASE)
