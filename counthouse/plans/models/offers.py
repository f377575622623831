"""Next-product recommendations for client units, based on product co-occurrence.

Candidates are scored by summing their affinity with each product a unit holds (Deshpande and Karypis,
"Item-based top-N recommendation algorithms"). The model is a sparse table of product pairs, built
and applied with joins, so every product is both an input and a candidate.
"""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    desc,
    expr,
    isnotnull,
    row_number,
    sort_array,
)

from counthouse.operators.ordered import OrderedGroups
from counthouse.operators.pairs import salted_join
from counthouse.operators.skew import join_lookup
from counthouse.plans.organisation import is_real_unit
from counthouse.workspace import materialize

# Tuned by backtesting September to November 2024 holdings against product uptake through February 2025.
BASKET_SIZE_DAMPING = 0.5
POPULARITY_DAMPING = 0.75
PRIOR_HOLDERS = 20


def get_holdings(margins: DataFrame, as_of_date: date) -> DataFrame:
    """Return the distinct products held by each real client unit on or before `as_of_date`."""
    holdings = margins.where(
        (col("dt_referencia") <= as_of_date) & is_real_unit() & isnotnull("c_produto")
    )
    return holdings.select("c_nuc", "c_produto").distinct()


def recommend_offers(holdings: DataFrame, offers: int = 3) -> DataFrame:
    """Return the top-scoring products that each unit in `holdings` does not hold, ranked by `offer_rank`.

    Units with the same products share a basket, which is counted and scored once. Ties, including
    products with zero affinity, are broken by holder count and then by product code.
    """
    units = materialize(
        holdings.groupBy("c_nuc").agg(
            sort_array(collect_set("c_produto")).alias("products")
        )
    )
    baskets = materialize(
        units.groupBy("products").agg(
            F.min("c_nuc").alias("basket"), count("*").alias("units")
        )
    )
    basket_items = baskets.selectExpr(
        "basket", "units", "size(products) AS size", "explode(products) AS product"
    )
    popularity = materialize(_rank_by_popularity(basket_items))

    affinities = salted_join(
        basket_items,
        _compute_affinities(basket_items, popularity),
        ["product"],
        "basket",
    )
    # Include enough popular products to leave `offers` candidates after excluding those already held.
    fallback_ranks = baskets.select(
        "basket", expr(f"explode(sequence(1, size(products) + {offers})) AS place")
    )
    scores = (
        affinities.select("basket", "candidate", "affinity")
        .union(
            fallback_ranks.join(popularity, "place").selectExpr(
                "basket", "product", "0D"
            )
        )
        .groupBy("basket", col("candidate").alias("product"))
        # Cast to float so that tied scores stay equal regardless of summation order.
        .agg(F.sum("affinity").cast("float").alias("score"))
        .join(basket_items, ["basket", "product"], "left_anti")
        .join(popularity, "product")
    )
    rank_window = Window.partitionBy("basket").orderBy(desc("score"), "place")
    ranked = scores.withColumn("offer_rank", row_number().over(rank_window))
    top_offers = ranked.where(col("offer_rank") <= offers)
    unit_offers = join_lookup(units.join(baskets, "products"), top_offers, "basket")
    return unit_offers.selectExpr("c_nuc", "offer_rank", "product AS c_produto")


def _rank_by_popularity(basket_items: DataFrame) -> DataFrame:
    """Return each product's holder count (`holders`) and rank (`place`), where 1 is the most widely held."""
    products = basket_items.groupBy("product").agg(F.sum("units").alias("holders"))
    return (
        OrderedGroups.of_few(products, [], [desc("holders"), "product"])
        .with_row_number("place")
        .to_frame()
    )


def _compute_affinities(basket_items: DataFrame, popularity: DataFrame) -> DataFrame:
    """Compute the directional affinity for each co-occurring (`product`, `candidate`) pair.

    Large baskets and popular candidates are down-weighted because they provide weaker evidence
    of an association between two products.
    """
    holders = popularity.select(
        "product", (col("holders") + PRIOR_HOLDERS).alias("holders")
    )
    affinity = (
        col("together")
        / col("holders")
        / F.pow("candidate_holders", POPULARITY_DAMPING)
    )
    return (
        salted_join(
            basket_items,
            basket_items.selectExpr("basket", "product AS candidate"),
            ["basket"],
            "product",
        )
        .where("product <> candidate")
        .groupBy("product", "candidate")
        .agg(F.sum(col("units") / F.pow("size", BASKET_SIZE_DAMPING)).alias("together"))
        .join(holders, "product")
        .join(holders.toDF("candidate", "candidate_holders"), "candidate")
        .select("product", "candidate", affinity.alias("affinity"))
    )
