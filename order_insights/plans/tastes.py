"""What customers like: dishes to recommend, and dishes that the same customers order."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Iterator
from decimal import Decimal
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..sources.tables import stored
from .text import dish_key


def dishes_by_customer(orders: DataFrame) -> DataFrame:
    """``customer_id``, ``dish`` (folded) and ``n``, the order rows of each pair."""
    named = orders.where("customer_id is not null").select("customer_id", dish_key("order_item").alias("dish"))
    return named.where("dish <> ''").groupBy("customer_id", "dish").agg(F.count(F.lit(1)).alias("n"))


def _first(rows: DataFrame, by: str, order: list, n: int, place: str = "_place") -> DataFrame:
    return rows.withColumn(place, F.row_number().over(Window.partitionBy(by).orderBy(*order))).where(F.col(place) <= n)


def dish_recommendations(
    orders: DataFrame,
    as_of: dt.date | str = "2024-10-01",
    k: int = 5,
    favourites: int = 3,
    neighbours: int = 40,
    prior: float = 20.0,
    customers_a_task: int = 5_000,
) -> DataFrame:
    """The ``k`` dishes each customer is most likely to order next among those they haven't had.

    Customers with the same favourite dish are taken to be alike. A dish scores by the share of such customers who order
    it, summed over the customer's ``favourites`` most ordered dishes. With few such customers the share leans towards
    that of all customers; ``prior`` says how many count as few.

    Nothing pairs all customers with all dishes. Each customer meets the ``neighbours`` strongest dishes of each of their
    favourites, and as many of the most popular ones as they know already, plus ``k``. These hold at least ``k`` new
    dishes, or all there are.
    """
    known = stored(dishes_by_customer(orders.where(F.col("order_date") < F.lit(as_of))), "dishes-by-customer")
    counts = known.groupBy("customer_id").agg(F.count(F.lit(1)).cast("int").alias("knows"))
    people, most = counts.agg(F.count(F.lit(1)), F.coalesce(F.max("knows"), F.lit(0))).first()
    popular = known.groupBy("dish").agg(F.sum("n").alias("rows"), (F.count(F.lit(1)) / F.lit(float(people or 1))).alias("share"))
    popular = stored(popular, "popular-dishes")

    liked = _first(known, "customer_id", [F.desc("n"), "dish"], favourites).select("customer_id", F.col("dish").alias("favourite"))
    fans = liked.groupBy("favourite").agg(F.count(F.lit(1)).alias("fans"))
    together = liked.join(known.select("customer_id", "dish"), "customer_id").where("dish <> favourite")
    shares = together.groupBy("favourite", "dish").agg(F.count(F.lit(1)).alias("both")).join(fans, "favourite")
    shares = shares.withColumn("lean", F.col("both") / (F.col("fans") + prior))
    near = _first(shares, "favourite", [F.desc("lean"), "dish"], neighbours).select("favourite", "dish", "lean")
    near = stored(near, "dishes-by-favourite")

    # Only as many of the most popular dishes get a place as one customer knows at most, plus k.
    by_rows = [F.desc("rows"), F.col("dish")]
    ranked = popular.orderBy(*by_rows).limit(most + k).withColumn("place", F.row_number().over(Window.orderBy(*by_rows)))
    filling = counts.select("customer_id", F.explode(F.sequence(F.lit(1), F.col("knows") + k)).alias("place")).join(ranked, "place")
    leaning = liked.join(fans, "favourite").groupBy("customer_id").agg(F.sum(prior / (F.col("fans") + prior)).alias("open"))

    offers = filling.select("customer_id", "dish", F.lit(0.0).alias("lean")).union(liked.join(near, "favourite").select("customer_id", "dish", "lean"))
    # A customer gets many offers, so tasks are dealt a fixed number of customers, however many there are.
    offers = offers.repartition(people // customers_a_task + 1, "customer_id")
    offers = offers.groupBy("customer_id", "dish").agg(F.sum("lean").alias("lean"))
    new = offers.join(known.select("customer_id", "dish"), ["customer_id", "dish"], "left_anti")
    scored = new.join(popular, "dish").join(leaning, "customer_id").withColumn("score", F.col("lean") + F.col("open") * F.col("share"))
    best = _first(scored, "customer_id", [F.desc("score"), F.desc("rows"), "dish"], k, "recommendation_rank")
    return best.select("customer_id", "recommendation_rank", "dish")


def _customer_bits(dishes: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Turns customers' lists of dish numbers into blocks: a row of bits per dish, a bit per customer."""
    most = max(8, (1 << 25) // max(dishes, 1))  # customers in a block, so that one needs up to 32 MB before packing

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, most):
                lists = batch.column(0).slice(at, most)
                has = np.zeros((dishes, len(lists)), bool)
                has[lists.flatten().to_numpy(), np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy())] = True
                yield pa.RecordBatch.from_pydict({"bits": [np.packbits(has, axis=1).tobytes()]})

    return blocks


def _count_larger_sets(dishes: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Counts a block's customers for each set made of a family's common dishes and two of its last ones."""

    def counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for bits, families in zip(batch.column(0), batch.column(1), strict=True):
                has = np.frombuffer(bits.as_py(), np.uint8).reshape(dishes, -1)
                for family in families.as_py():
                    common, lasts = family["common"], np.array(family["lasts"])
                    ends = has[lasts] & np.bitwise_and.reduce(has[common], axis=0) if common else has[lasts]
                    places, customers = [], []
                    for k in range(len(lasts) - 1):
                        n = np.bitwise_count(ends[k + 1 :] & ends[k]).sum(axis=1, dtype=np.int64)
                        places += [[*common, lasts[k], x] for x in lasts[k + 1 :][n > 0]]
                        customers.append(n[n > 0])
                    yield pa.RecordBatch.from_pydict({"places": pa.array(places, pa.list_(pa.int32())), "customers": np.concatenate(customers)})

    return counts


def dishes_ordered_together(orders: DataFrame, min_support: Decimal | str = "0.02") -> DataFrame:
    """Sets of two or more dishes that at least a share ``min_support`` of customers ordered, at any time each.

    Returns ``dishes`` in order, ``customers``, ``support`` and ``lift``: how much more often customers order the set than
    if they chose its dishes independently.

    Sets grow by one dish a step. Two sets that enough customers order and that differ in their last dish only make a
    larger one, whose customers are counted on bits: each task holds blocks of customers, a bit for each and dish.
    """
    known = stored(dishes_by_customer(orders).select("customer_id", "dish"), "dishes-by-customer")
    people = known.groupBy("customer_id").agg(F.count(F.lit(1))).count()
    enough = F.col("customers") >= F.lit(Decimal(min_support) * people)
    single = known.groupBy("dish").agg(F.count(F.lit(1)).alias("customers")).where(enough)
    single = stored(single.withColumn("place", F.row_number().over(Window.orderBy("dish")) - 1), "dishes-by-place")
    dishes = single.count()
    lists = known.join(single, "dish").groupBy("customer_id").agg(F.collect_list("place").alias("places")).select("places")
    blocks = stored(lists.mapInArrow(_customer_bits(dishes), "bits binary"), "customer-bits")

    sets, found = single.select(F.array("place").alias("places"), "customers"), []
    while not found or not sets.isEmpty():
        families = sets.groupBy(F.expr("slice(places, 1, size(places) - 1)").alias("common")).agg(F.array_sort(F.collect_list(F.element_at("places", -1))).alias("lasts"))
        shares = families.where(F.size("lasts") > 1).groupBy(F.pmod(F.hash("common"), F.lit(sets.count() // 10_000 + 1))).agg(F.collect_list(F.struct("common", "lasts")).alias("families"))
        counts = blocks.crossJoin(shares.select("families")).mapInArrow(_count_larger_sets(dishes), "places array<int>, customers bigint")
        sets = stored(counts.groupBy("places").agg(F.sum("customers").alias("customers")).where(enough), "dish-sets")
        found.append(sets)

    alone = single.select("place", "dish", (F.col("customers") / people).alias("alone"))
    several = reduce(DataFrame.union, found).select("places", "customers", F.explode("places").alias("place")).join(alone, "place")
    listed = several.groupBy("places", "customers").agg(F.array_sort(F.collect_list("dish")).alias("dishes"), F.product("alone").alias("chance"))
    return listed.select("dishes", "customers", (F.col("customers") / people).alias("support"), (F.col("customers") / people / F.col("chance")).alias("lift"))
