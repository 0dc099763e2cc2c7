"""Catalog operators: the order-to-product join, the price map and catalog checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.schemas import DEFAULT_CATEGORIES
from tallyhouse.sources.tables import with_storage_order

ORDER_COLUMNS = ("product_id", "quantity", "price_per_unit", "timestamp")

# Leading or trailing Unicode white space (tab and no-break space included).
_EDGE_SPACE = r"^\p{IsWhite_Space}+|\p{IsWhite_Space}+$"


def catalog_side(products: DataFrame, *cols: str) -> DataFrame:
    """Products narrowed to ``ProductID`` and ``cols``, ids that can match only.

    NULL ids never match an equi-join, so they are dropped before the join.
    """
    return products.where(F.col("ProductID").isNotNull()).select("ProductID", *cols)


def catalog_join(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Inner join of orders to every catalog row with ``ProductID = product_id``.

    Keeps the order columns unchanged and attaches ``Category`` and ``Price``.
    Orders with a NULL or unlisted id drop out; an id listed twice gives two rows.
    """
    side = catalog_side(products, "Category", "Price")
    joined = orders.join(side, orders["product_id"] == side["ProductID"], "inner")
    return joined.select(*[orders[c] for c in orders.columns], side["Category"], side["Price"])


def price_map(products: DataFrame) -> DataFrame:
    """One price per listed id: the Price of the id's last row in stored order.

    ``listings`` counts the id's rows.  The last row wins even when its Price is NULL.
    """
    ordered = with_storage_order(products.where(F.col("ProductID").isNotNull()), "__pos")
    return (ordered.groupBy("ProductID")
            .agg(F.max_by("Price", "__pos").alias("Price"), F.count(F.lit(1)).alias("listings")))


def category_issue(category="Category", categories=DEFAULT_CATEGORIES):
    """At most one category issue: NULL, a case/space variant of a listed name, or unlisted."""
    cat = F.col(category)
    exact = cat.isin(*categories)
    folded = F.lower(F.regexp_replace(cat, _EDGE_SPACE, ""))
    variant = folded.isin(*[c.lower() for c in categories])
    return (F.when(cat.isNull(), F.lit("null_category"))
            .when(exact, F.lit(None).cast("string"))
            .when(variant, F.lit("category_variant"))
            .otherwise(F.lit("unlisted_category")))


def catalog_validation(products: DataFrame, categories=DEFAULT_CATEGORIES) -> DataFrame:
    """Per (ProductID, issue), the number of catalog rows with that issue.

    Row issues are counted with one aggregation; ``duplicate_id`` comes from a
    per-id count, so no row is joined back to its id's group.
    """
    issues = F.filter(F.array(
        F.when(F.col("ProductID").isNull(), F.lit("null_id")),
        F.when(F.col("Price").isNull(), F.lit("null_price")),
        F.when(F.col("Price") <= 0, F.lit("nonpositive_price")),
        category_issue("Category", categories),
    ), lambda x: x.isNotNull())
    row_issues = (products.select("ProductID", F.explode(issues).alias("issue"))
                  .groupBy("ProductID", "issue").agg(F.count(F.lit(1)).alias("rows")))
    duplicates = (products.where(F.col("ProductID").isNotNull())
                  .groupBy("ProductID").agg(F.count(F.lit(1)).alias("rows"))
                  .where(F.col("rows") > 1)
                  .select("ProductID", F.lit("duplicate_id").alias("issue"), "rows"))
    return row_issues.unionByName(duplicates)


def product_price_history(exports: DataFrame) -> DataFrame:
    """The periods during which successive catalog exports list each price of a product.

    A period ends with the first export that lacks the price, and a price that
    returns begins another.  The exports are numbered first, which takes one row
    each; a period is then a run of listings whose number rises as fast as their
    count.
    """
    times = exports.select("exported_at").distinct()
    numbered = times.select("exported_at", F.row_number().over(Window.orderBy("exported_at")).alias("__export"))
    listings = (exports.where(F.col("ProductID").isNotNull() & F.col("Price").isNotNull())
                .select("ProductID", "Price", "exported_at").distinct().join(numbered, "exported_at"))
    count = F.row_number().over(Window.partitionBy("ProductID", "Price").orderBy("__export"))
    periods = (listings.withColumn("__run", F.col("__export") - count).groupBy("ProductID", "Price", "__run")
               .agg(F.min("exported_at").alias("valid_from"), (F.max("__export") + 1).alias("__next"),
                    F.count(F.lit(1)).alias("exports")))
    following = numbered.select(F.col("__export").alias("__next"), F.col("exported_at").alias("valid_to"))
    return periods.join(following, "__next", "left").select("ProductID", "Price", "valid_from", "valid_to", "exports")


# Result SQL (DuckDB) over the whole tables.

PRODUCT_PRICE_HISTORY_SQL = """
WITH e AS (SELECT exported_at, row_number() OVER (ORDER BY exported_at) AS k,
             lead(exported_at) OVER (ORDER BY exported_at) AS following
           FROM (SELECT DISTINCT exported_at FROM catalog_history)),
l AS (SELECT DISTINCT ProductID, Price, k FROM catalog_history JOIN e USING (exported_at)
      WHERE ProductID IS NOT NULL AND Price IS NOT NULL),
r AS (SELECT *, k - row_number() OVER (PARTITION BY ProductID, Price ORDER BY k) AS run FROM l)
SELECT ProductID, Price, timezone('UTC', min(e.exported_at)) AS valid_from,
  timezone('UTC', CASE WHEN max(r.k) < (SELECT max(k) FROM e) THEN arg_max(e.following, r.k) END) AS valid_to,
  count(*) AS exports
FROM r JOIN e ON e.k = r.k GROUP BY ProductID, Price, run
"""

CATALOG_JOIN_SQL = """
SELECT o.product_id, o.quantity, o.price_per_unit, o.timestamp, p.Category, p.Price
FROM order_items o JOIN products p ON p.ProductID = o.product_id
"""

PRICE_MAP_SQL = """
WITH p AS (SELECT *, row_number() OVER () AS pos FROM products)
SELECT ProductID, (list(Price ORDER BY pos DESC))[1] AS Price, COUNT(*) AS listings
FROM p WHERE ProductID IS NOT NULL GROUP BY ProductID
"""

_TRIMMED_SQL = r"lower(regexp_replace(Category, '^[\s\p{Z}\x{85}\x{0B}]+|[\s\p{Z}\x{85}\x{0B}]+$', '', 'g'))"

CATALOG_VALIDATION_SQL = f"""
WITH issues AS (
  SELECT ProductID, 'null_id' AS issue FROM products WHERE ProductID IS NULL
  UNION ALL SELECT ProductID, 'null_price' FROM products WHERE Price IS NULL
  UNION ALL SELECT ProductID, 'nonpositive_price' FROM products WHERE Price <= 0
  UNION ALL SELECT ProductID,
    CASE WHEN Category IS NULL THEN 'null_category'
         WHEN {_TRIMMED_SQL} IN ({", ".join(f"'{c.lower()}'" for c in DEFAULT_CATEGORIES)}) THEN 'category_variant'
         ELSE 'unlisted_category' END
  FROM products
  WHERE Category IS NULL OR Category NOT IN ({", ".join(f"'{c}'" for c in DEFAULT_CATEGORIES)}))
SELECT ProductID, issue, COUNT(*) AS rows FROM issues GROUP BY ProductID, issue
UNION ALL
SELECT ProductID, 'duplicate_id', COUNT(*) FROM products
WHERE ProductID IS NOT NULL GROUP BY ProductID HAVING COUNT(*) > 1
"""
