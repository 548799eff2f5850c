"""Jobs about people: where they lived, who stopped buying, and what to recommend to them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.text import canonical_text
from ..operators import clean
from ..operators.sales import SALES_COLUMNS, build_sales
from ..session import new_work_dir, unique_name
from ..sources import catalog
from ..sources.parquet import stored, write_parquet
from ..sources.tables import Tables, as_tables
from ..sources.versions import VersionedTable
from .changes import MONTH, gold_table, refresh_orders, with_month

#: Products recommended to each person.
RECOMMENDED = 10
#: How many of a person's next products a purchase is linked with.
FOLLOWING = 3
#: Links a product needs before its followers weigh half as much as their own popularity.
PRIOR_LINKS = 200.0


def _stays(orders: DataFrame, owner: list[str]) -> DataFrame:
    """Neighbouring rows of each ``owner`` with the same place as one row; ``at`` orders them, ``n_orders`` adds up."""
    place, order = F.struct("customer_city", "customer_state"), Window.partitionBy(owner).orderBy("at")
    moved = ~place.eqNullSafe(F.lag(place).over(order)) | (F.row_number().over(order) == 1)
    numbered = orders.withColumn("moved", moved.cast("int")).withColumn("stay", F.sum("moved").over(order))
    return numbered.groupBy(*owner, "stay").agg(
        F.min("at").alias("at"), F.first("customer_city").alias("customer_city"), F.first("customer_state").alias("customer_state"), F.sum("n_orders").alias("n_orders"))


def customer_move_history(spark: SparkSession, source) -> DataFrame:
    """Where each person lived and since when, by the addresses of their orders.

    A person's orders are first reduced to stays month by month and then as a
    whole, so someone with very many orders isn't worked on by one task.
    """
    t = as_tables(spark, source)
    spellings = t.customers.select("customer_city").distinct().select(F.col("customer_city").alias("_written"), canonical_text("customer_city").alias("_city"))
    orders = clean.purchases_with_person(t, "order_purchase_timestamp")
    placed = orders.join(spellings, F.col("customer_city") == F.col("_written"), "left").select(
        "customer_unique_id", F.date_trunc("month", "order_purchase_timestamp").alias("month"), F.struct("order_purchase_timestamp", "order_id").alias("at"),
        F.col("_city").alias("customer_city"), "customer_state", F.lit(1).cast("bigint").alias("n_orders"))
    stays = _stays(_stays(placed, ["customer_unique_id", "month"]), ["customer_unique_id"])
    since = F.col("at.order_purchase_timestamp")
    following = F.lead(since).over(Window.partitionBy("customer_unique_id").orderBy("stay"))
    return stays.select("customer_unique_id", F.col("stay").alias("version"), "customer_city", "customer_state", since.alias("valid_from"), following.alias("valid_to"), "n_orders")


def customers_by_month(t: Tables) -> DataFrame:
    """Customers rows with the month of the latest purchase made under their customer_id."""
    bought = t.orders.groupBy(F.col("customer_id").alias("_id")).agg(F.max("order_purchase_timestamp").alias("order_purchase_timestamp"))
    return with_month(t.customers.join(bought, F.col("customer_id") == F.col("_id"), "left")).drop("_id", "order_purchase_timestamp")


def inactive_people(t: Tables, cutoff: str) -> DataFrame:
    """People whose latest purchase was before ``cutoff``; those without a purchase are not among them."""
    bought = t.orders.select("customer_id", "order_purchase_timestamp").join(t.customers.select("customer_id", "customer_unique_id"), "customer_id")
    latest = bought.groupBy("customer_unique_id").agg(F.max("order_purchase_timestamp").alias("latest"))
    return latest.where(F.col("latest") < F.lit(cutoff).cast("timestamp_ntz")).select("customer_unique_id")


def purge_people(people: DataFrame, customers: VersionedTable, gold: VersionedTable, t: Tables) -> list[str]:
    """Remove the customers rows of ``people`` from silver, and their ids and cities from gold.

    Only months with rows of these people get new files.  Earlier versions leave the
    catalog; the folders that still hold the people's data are returned, for
    their owner to delete.  Purging the same people again changes nothing.
    """
    months = customers.parts_with(people, "customer_unique_id")
    if not months:
        return []
    standing = customers.rows()
    named = standing.join(people, "customer_unique_id", "left_semi")
    orders = t.orders.join(named.select("customer_id"), "customer_id", "left_semi").select("order_id").distinct()
    left = standing.where(F.col(MONTH).isin(months)).join(people, "customer_unique_id", "left_anti").select(standing.columns)
    orders = orders.checkpoint()  # found through the rows that are about to go
    customers.publish(left, months)
    refresh_orders(gold, t.with_tables(customers=customers.rows().drop(MONTH)), orders)
    return customers.forget_others() + gold.forget_others()


def purge_inactive_people(spark: SparkSession, source, cutoff: str = "2022-01-01 00:00:00") -> DataFrame:
    """Publish silver customers and gold, purge everyone who hasn't bought since ``cutoff``, and return gold."""
    t, root = as_tables(spark, source), new_work_dir(spark, "purge")
    customers = VersionedTable(spark, unique_name("silver"), "customers", root, MONTH)
    customers.publish(customers_by_month(t))
    gold = gold_table(spark, unique_name("gold"), root)
    gold.publish(with_month(build_sales(t)))
    purge_people(inactive_people(t, cutoff).checkpoint(), customers, gold, t)
    return gold.rows().select(SALES_COLUMNS)


def purchases(t: Tables) -> DataFrame:
    """Each product that a person bought, once, with the time of the first purchase."""
    items = clean.items(t, "product_id").where("product_id is not null").select("order_id", "product_id")
    orders = clean.purchases_with_person(t, "order_purchase_timestamp").select("order_id", "customer_unique_id", "order_purchase_timestamp")
    return items.join(orders, "order_id").groupBy("customer_unique_id", "product_id").agg(F.min("order_purchase_timestamp").alias("bought_at"))


def fit_recommendations(bought: DataFrame) -> tuple[DataFrame, DataFrame]:
    """What the recommendations are made from: popular products and what follows each product.

    ``popular`` has product_id, share (of all people) and place (from 1).  ``follows``
    has, for each product, the products that the same people bought next, with
    the share of its links.  A purchase is linked with the next ``FOLLOWING``
    only, so the links of a person grow with their purchases and not with the square.
    Nobody has more rows here than the catalogue has products.
    """
    people = bought.agg(F.count_distinct("customer_unique_id").alias("people"))
    buyers = bought.groupBy("product_id").agg(F.count("*").alias("buyers"))
    by_buyers = Window.orderBy(F.desc("buyers"), "product_id")  # the catalogue of products doesn't grow with the orders
    popular = buyers.crossJoin(F.broadcast(people)).select("product_id", (F.col("buyers") / F.col("people")).alias("share"), F.row_number().over(by_buyers).alias("place"))
    in_order = Window.partitionBy("customer_unique_id").orderBy("bought_at", "product_id")
    following = bought.select(F.col("product_id").alias("after"), F.array(*[F.lead("product_id", i).over(in_order) for i in range(1, FOLLOWING + 1)]).alias("next"))
    links = following.select("after", F.explode("next").alias("product_id")).where(F.col("product_id").isNotNull())
    both = links.union(links.select("product_id", "after"))
    counted = both.groupBy("after", "product_id").agg(F.count("*").alias("n"))
    totals = counted.groupBy("after").agg(F.sum("n").alias("links"))
    best = Window.partitionBy("after").orderBy(F.desc("n"), "product_id")
    follows = counted.withColumn("at", F.row_number().over(best)).where(F.col("at") <= 2 * RECOMMENDED).join(totals, "after")
    return popular, follows.select("after", "product_id", (F.col("n") / (F.col("links") + PRIOR_LINKS)).alias("lift"))


def recommend(bought: DataFrame, popular: DataFrame, follows: DataFrame) -> DataFrame:
    """The ``RECOMMENDED`` products with the highest scores for each person, none of which they bought.

    The score is a product's popularity plus what the person's own products add to it.
    Someone with k products surely finds enough new ones among the k + 10 most
    popular, so nobody is paired with the whole catalogue.

    Products travel to the people as one list per purchase and one per person, and
    are told apart only there: everything about a person is shuffled once.
    """
    person = "customer_unique_id"
    offer = F.struct("product_id", "share", "lift")
    linked = follows.join(popular.select("product_id", "share"), "product_id").groupBy("after").agg(F.collect_list(offer).alias("next"))
    own = F.struct(F.col("after").alias("product_id"), F.lit(None).cast("double").alias("share"), F.lit(0.0).alias("lift"))
    by_purchase = bought.select(person, F.col("product_id").alias("after")).join(linked, "after", "left")
    by_purchase = by_purchase.select(person, F.concat(F.array(own), F.coalesce("next", F.array().cast(linked.schema["next"].dataType))).alias("offers"))
    owned = bought.groupBy(person).agg(F.count("*").alias("k"))
    ahead = owned.select("k").distinct().select("k", F.explode(F.sequence(F.lit(1), (F.col("k") + RECOMMENDED).cast("int"))).alias("place"))
    common = ahead.join(popular, "place").withColumn("lift", F.lit(0.0)).groupBy("k").agg(F.collect_list(offer).alias("offers"))
    offers = by_purchase.union(owned.join(common, "k").select(person, "offers")).repartition(person).select(person, F.inline("offers"))
    scored = offers.groupBy(person, "product_id").agg(F.sum("lift").alias("lift"), F.max("share").alias("share"), F.bool_or(F.col("share").isNull()).alias("has"))
    new = scored.where(~F.col("has")).select(person, "product_id", (F.col("share") + F.col("lift")).alias("score"))
    rank = F.row_number().over(Window.partitionBy(person).orderBy(F.desc("score"), "product_id"))
    return new.withColumn("rank", rank.cast("bigint")).where(F.col("rank") <= RECOMMENDED).select(person, "rank", "product_id", "score")


def product_recommendations(spark: SparkSession, source, cutoff: str = "2023-07-01 00:00:00") -> DataFrame:
    """Ten products for everyone who bought before ``cutoff``, from a model that is saved as two tables."""
    t = as_tables(spark, source)
    current = clean.orders(t, "customer_id", "order_purchase_timestamp").where(F.col("order_purchase_timestamp") < F.lit(cutoff).cast("timestamp_ntz"))
    bought = stored(purchases(t.with_tables(orders=current)), "purchases")
    database, root = catalog.ensure_database(spark, unique_name("model")), new_work_dir(spark, "recommendations")
    for name, rows in zip(("popular", "follows"), fit_recommendations(bought)):
        catalog.register_table(spark, database, name, write_parquet(rows, f"{root}/{name}"))
    return recommend(bought, *[catalog.read_table(spark, database, n) for n in ("popular", "follows")])
