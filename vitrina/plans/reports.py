"""Reports over the store's tables.

Stored copies of an order count once everywhere.  Facts are summed per key before tables are joined, so
joins never multiply them and a very active customer, product or day is no burden on one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrina.sources.tables import read_table

#: Sums of money, wide enough for ten billion rows of the tables' own type.
MONEY = "decimal(28,2)"


def _orders(spark: SparkSession, root: str, *columns: str) -> DataFrame:
    return read_table(spark, root, "pedidos").select("id_pedido", *columns).dropDuplicates(["id_pedido"])


def _count(c: str) -> Column:
    return F.coalesce(c, F.lit(0)).cast("bigint").alias(c)


def _money(c: str) -> Column:
    return F.coalesce(F.col(c).cast(MONEY), F.lit(0).cast(MONEY)).alias(c)


def customer_summary(spark: SparkSession, root: str) -> DataFrame:
    """Orders, returns and reviews of every customer in one row, also of those without any."""
    returns = read_table(spark, root, "devoluciones").where("id_pedido is not null").groupBy("id_pedido").agg(F.count("*").alias("n_devoluciones"))
    orders = _orders(spark, root, "id_cliente", "fecha_pedido", "total_general").join(returns, "id_pedido", "left")
    bought = orders.where("id_cliente is not null").groupBy("id_cliente").agg(
        F.count("*").alias("n_pedidos"), F.sum("total_general").alias("total"), F.min("fecha_pedido").alias("primer_pedido"),
        F.max("fecha_pedido").alias("ultimo_pedido"), F.sum("n_devoluciones").alias("n_devoluciones"),
    )
    reviews = read_table(spark, root, "resenas").where("id_cliente is not null").groupBy("id_cliente").agg(F.count("*").alias("n_resenas"))
    rows = read_table(spark, root, "clientes").select("id_cliente").join(bought, "id_cliente", "left").join(reviews, "id_cliente", "left")
    return rows.select("id_cliente", _count("n_pedidos"), _money("total"), "primer_pedido", "ultimo_pedido", _count("n_devoluciones"), _count("n_resenas"))


def monthly_balance(spark: SparkSession, root: str) -> DataFrame:
    """Sales, purchases and returns of each calendar month; what has no date is in a row of its own."""
    def by_month(rows: DataFrame, day: str, n: str, amount: Column | None = None, name: str = "ventas") -> DataFrame:
        sums = [] if amount is None else [F.sum(amount).alias(name)]
        return rows.groupBy(F.trunc(day, "month").alias("mes")).agg(F.count("*").alias(n), *sums)

    sold = by_month(_orders(spark, root, "fecha_pedido", "total_general"), "fecha_pedido", "n_pedidos", F.col("total_general"))
    bought = by_month(read_table(spark, root, "compras"), "fecha_compra", "n_compras", F.col("precio_compra"), "gasto")
    returned = by_month(read_table(spark, root, "devoluciones"), "fecha_devolucion", "n_devoluciones")
    every = sold.unionByName(bought, allowMissingColumns=True).unionByName(returned, allowMissingColumns=True)
    sums = every.groupBy("mes").agg(*(F.sum(c).alias(c) for c in ("n_pedidos", "ventas", "n_compras", "gasto", "n_devoluciones")))
    return sums.select("mes", _count("n_pedidos"), _money("ventas"), _count("n_compras"), _money("gasto"), _count("n_devoluciones"))


def campaign_sales(spark: SparkSession, root: str) -> DataFrame:
    """What was sold on the days of each discount campaign, and on as many days before it.

    Orders are summed per day first, so campaigns meet at most one row for each day they last.
    """
    days = _orders(spark, root, "fecha_pedido", "total_general").groupBy(F.col("fecha_pedido").alias("dia")).agg(F.count("*").alias("n"), F.sum("total_general").alias("total"))
    length = F.greatest(F.coalesce(F.datediff("fecha_fin", "fecha_inicio") + 1, F.lit(0)), F.lit(0))
    campaigns = read_table(spark, root, "descuentos").select("id_descuento", "fecha_inicio", "fecha_fin", length.alias("dias"))
    covered = campaigns.where("dias > 0").select(
        "id_descuento", "fecha_inicio", F.explode(F.sequence(F.date_sub("fecha_inicio", F.col("dias")), F.col("fecha_fin"))).alias("dia")).join(days, "dia")
    during = F.col("dia") >= F.col("fecha_inicio")
    sums = covered.groupBy("id_descuento").agg(
        F.sum(F.when(during, F.col("n"))).alias("n_pedidos"), F.sum(F.when(during, F.col("total"))).alias("ventas"),
        F.sum(F.when(~during, F.col("n"))).alias("n_pedidos_antes"), F.sum(F.when(~during, F.col("total"))).alias("ventas_antes"),
    )
    return campaigns.join(sums, "id_descuento", "left").select(
        "id_descuento", "dias", _count("n_pedidos"), _money("ventas"), _count("n_pedidos_antes"), _money("ventas_antes"))


def returns_by_type(spark: SparkSession, root: str) -> DataFrame:
    """Returns of each type, with the orders that they concern; each order counts once in a type."""
    returned = read_table(spark, root, "devoluciones").groupBy("id_tipo_devolucion", "id_pedido").agg(F.count("*").alias("n"), F.sum("cantidad").alias("unidades"))
    orders = _orders(spark, root, "total_general").withColumn("known", F.lit(True))
    by_type = returned.join(orders, "id_pedido", "left").groupBy("id_tipo_devolucion").agg(
        F.sum("n").alias("n_devoluciones"), F.sum("unidades").alias("unidades"), F.count("known").alias("n_pedidos"), F.sum("total_general").alias("valor"))
    types = read_table(spark, root, "tipos_devolucion").select("id_tipo_devolucion", "descripcion")
    return by_type.join(types, "id_tipo_devolucion", "full").select(
        "id_tipo_devolucion", "descripcion", _count("n_devoluciones"), _count("unidades"), _count("n_pedidos"), _money("valor"))
