"""Actionable sales alerts: churning customers, loss-making products and discounts that exceed policy."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    bool_or,
    col,
    collect_list,
    count,
    datediff,
    desc,
    equal_null,
    explode,
    expr,
    floor,
    greatest,
    lead,
    lit,
    map_from_entries,
    max_by,
    next_day,
    row_number,
    sequence,
    struct,
    when,
)

from tallyhouse.functions.columns import to_exact_decimal, sums
from tallyhouse.functions.money import (
    THOUSANDTH,
    change_percent,
    ratio,
    round_metric,
    sum_cents,
)
from tallyhouse.operators.alerting import alert_rule, evaluate_alert_rules
from tallyhouse.operators.ranking import rank_rows
from tallyhouse.plans import sales
from tallyhouse.runtime import broadcast_if_small, checkpoint
from tallyhouse.sources.star import Source, Star, shared

# The highest mean discount that policy allows.
MAX_DISCOUNT = 0.09

_WORD_BITS = 64


@shared
def buying_rhythm(star: Star) -> DataFrame:
    """Summarize each customer's days with a delivered order, plus the seller of its latest order in any status."""
    purchase_day = when(col("bought"), col("fecha"))
    return (
        star.orders.groupBy("cliente_id", "fecha")
        .agg(
            max_by("vendedor_id", "pedido_id").alias("seller"),
            bool_or(sales.is_delivered()).alias("bought"),
        )
        .groupBy("cliente_id")
        .agg(
            max_by("seller", "fecha").alias("vendedor_id"),
            count(purchase_day).alias("purchase_days"),
            F.min(purchase_day).alias("first_day"),
            F.max(purchase_day).alias("last_day"),
        )
    )


def alert_dormant(
    spark: SparkSession,
    source: Source,
    *,
    gap_factor: float = 3.0,
    min_idle_days: int = 30,
    min_purchase_days: int = 5,
    months: int = sales.HISTORY_MONTHS,
) -> DataFrame:
    """Return customers idle far longer than their usual purchase gap, with their seller and the margin at risk.

    A shop that orders twice a year is not dormant after two months, while one that orders weekly is.
    """
    star = Star.open(spark, source)
    mean_gap = ratio(datediff("last_day", "first_day"), col("purchase_days") - 1)
    idle_days = col("idle_days")
    usual_gap = col("usual_gap_days")
    dormant_customers = (
        buying_rhythm(star)
        .filter(col("purchase_days") >= min_purchase_days)
        .withColumns(
            {
                "usual_gap_days": mean_gap.cast("int"),
                "idle_days": datediff(sales.cutoff(star), "last_day"),
            }
        )
        .filter(
            (idle_days > min_idle_days)
            & (idle_days > usual_gap * to_exact_decimal(gap_factor))
        )
    )
    return (
        dormant_customers.join(
            sales.customer_sales(star).drop("idle_days"), "cliente_id"
        )
        .join(star.sellers, "vendedor_id")
        .select(
            "cliente_id",
            "razon_social",
            "canal",
            "localidad",
            "vendedor_id",
            col("nombre").alias("vendedor"),
            usual_gap,
            idle_days,
            ratio(idle_days, usual_gap, 1).alias("gap_multiple"),
            ratio("margin", months).alias("monthly_margin"),
        )
    )


def alert_volume_drop(
    spark: SparkSession,
    source: Source,
    *,
    quarter_days: int = 90,
    prior_quarters: int = 3,
    share_left: float = 0.6,
) -> DataFrame:
    """Return active customers whose last-quarter spend is below ``share_left`` of their prior quarterly mean."""
    star = Star.open(spark, source)
    age_days, net_cents, recent_spend, prior_spend = map(
        col, ("age", "net_cents", "recent", "prior")
    )
    run_rate = recent_spend * prior_quarters
    return (
        sales.order_sales(star)
        .withColumn("age", datediff(sales.cutoff(star), "fecha"))
        .filter(age_days < quarter_days * (prior_quarters + 1))
        .groupBy("cliente_id")
        .agg(
            sum_cents(when(age_days < quarter_days, net_cents)).alias("recent"),
            sum_cents(when(age_days >= quarter_days, net_cents)).alias("prior"),
        )
        .filter(
            (recent_spend > 0)
            & (prior_spend > 0)
            & (run_rate < prior_spend * to_exact_decimal(share_left))
        )
        .join(star.customers, "cliente_id")
        .select(
            "cliente_id",
            "razon_social",
            "canal",
            ratio(prior_spend, prior_quarters).alias("prior_quarter_mean"),
            round_metric(recent_spend).alias("last_quarter"),
            change_percent(run_rate, prior_spend).alias("change_pct"),
            ratio(prior_spend - run_rate, prior_quarters).alias("drop_amount"),
        )
    )


def alert_whitespace(
    spark: SparkSession, source: Source, *, active_days: int = 90
) -> DataFrame:
    """Return categories that an active customer never bought but its channel peers did, valued at their mean spend.

    Spend is aggregated per channel only. Each customer's categories are encoded as a bitmask, 64 per ``word``, so
    that a task shuffles one row per customer instead of one per customer and category.
    """
    star = Star.open(spark, source)
    categories = _category_bits(star)
    products = star.products.join(categories, equal_null("categoria", "category"))
    totals = checkpoint(
        sales.billable_lines(star)
        .join(
            broadcast_if_small(products.select("producto_id", "word", "bit")),
            "producto_id",
        )
        .groupingSets(
            [["canal", "word", "cliente_id"], ["canal", "word", "bit"]],
            "canal",
            "word",
            "cliente_id",
            "bit",
        )
        .agg(
            bit_or("bit").alias("bought"),
            F.max("fecha").alias("last_sale"),
            sum_cents("net_cents").alias("spent"),
        )
    )
    customer_bitmasks = totals.filter("bit IS NULL").drop("bit", "spent")
    buyer_counts = (
        customer_bitmasks.select(
            "canal",
            "word",
            "bought",
            explode(lit(list(range(_WORD_BITS)))).alias("shift"),
        )
        .filter("getbit(bought, shift) = 1")
        .groupBy("canal", "word", expr("shiftleft(1L, shift)").alias("bit"))
        .count()
    )
    mean_spend = (
        totals.join(buyer_counts, ["canal", "word", "bit"])
        .join(categories, ["word", "bit"])
        .select(
            "canal",
            "word",
            "bit",
            "category",
            ratio("spent", "count").alias("opportunity"),
        )
    )
    customers = star.customers.withColumn(
        "last_order", star.orders.agg(F.max("fecha")).scalar()
    )
    bitmask_by_word = map_from_entries(collect_list(struct("word", "bought")))
    return (
        customer_bitmasks.groupBy("cliente_id", "word")
        .agg(F.max("last_sale").alias("last_sale"), bit_or("bought").alias("bought"))
        .groupBy("cliente_id")
        .agg(F.max("last_sale").alias("last_sale"), bitmask_by_word.alias("bought"))
        .join(customers, "cliente_id")
        .filter(datediff("last_order", "last_sale") < active_days)
        .join(broadcast_if_small(mean_spend), "canal")
        .filter(
            "category IS NOT NULL AND zeroifnull(try_element_at(bought, word)) & bit = 0"
        )
        # Exclude buyers of uncategorized products, since those products could belong to any category.
        .filter("zeroifnull(try_element_at(bought, 0L)) & 1 = 0")
        .selectExpr(
            "cliente_id",
            "category AS categoria",
            "razon_social",
            "canal",
            "opportunity",
        )
    )


def alert_sustained_decline(spark: SparkSession, source: Source) -> DataFrame:
    """Return products whose units fell three times in a row up to the latest month, skipping months without sales."""
    monthly = sales.product_month_sales(Star.open(spark, source))
    monthly = checkpoint(
        monthly.select("producto_id", "producto", "categoria", "month", "units")
    )
    product_window = Window.partitionBy("producto_id").orderBy("month")
    lagged_units = {
        f"units_{lag}_back": F.lag("units", lag).over(product_window)
        for lag in (3, 2, 1)
    }
    return (
        monthly.withColumns(lagged_units)
        .filter(col("month") == monthly.agg(F.max("month")).scalar())
        .filter(
            "units < units_1_back AND units_1_back < units_2_back AND units_2_back < units_3_back"
        )
        .select(
            "producto_id",
            "producto",
            "categoria",
            *lagged_units,
            col("units").alias("units_now"),
            change_percent("units", "units_3_back").alias("change_pct"),
        )
    )


def alert_board(
    spark: SparkSession,
    source: Source,
    *,
    dormant_days: int = sales.DORMANT_DAYS,
    max_discount: float = MAX_DISCOUNT,
    months: int = sales.HISTORY_MONTHS,
) -> DataFrame:
    """Rank dormant customers, loss-making products and excessive discounts in one list by monthly impact."""
    star = Star.open(spark, source)
    margin = col("margin")
    line_metrics = checkpoint(_delivered_line_metrics(star))
    customer_alerts = evaluate_alert_rules(
        line_metrics.join(
            star.customers.withColumn("cutoff", sales.cutoff(star)), "cliente_id"
        ),
        alert_rule(
            "Cliente dormido",
            condition=(margin > 0) & (datediff("cutoff", "last_sale") > dormant_days),
            at_stake=margin,
            action="Contactar en la semana",
        ),
        alert_rule(
            "Descuento excesivo",
            condition=col("discount_mils") * THOUSANDTH
            > col("lines") * to_exact_decimal(max_discount),
            at_stake="given_away",
            action="Revisar condición comercial con el vendedor",
        ),
    ).selectExpr(
        "alert_type",
        "cliente_id AS entity_id",
        "razon_social AS entity",
        "action",
        "at_stake",
    )
    product_alerts = evaluate_alert_rules(
        line_metrics.join(star.products, "producto_id"),
        alert_rule(
            "Producto con margen negativo",
            condition=col("priced_margin") < 0,
            at_stake=-col("priced_margin"),
            action="Revisar precio de lista y descuentos",
        ),
    ).selectExpr(
        "alert_type",
        "producto_id AS entity_id",
        "nombre AS entity",
        "action",
        "at_stake",
    )
    return rank_rows(
        customer_alerts.unionByName(product_alerts),
        [desc("at_stake"), "alert_type", "entity_id"],
    ).select(
        "alert_type",
        "entity_id",
        "entity",
        "action",
        ratio("at_stake", months).alias("monthly_impact"),
        col("place").alias("priority"),
    )


def dormancy_alert_backtest(
    spark: SparkSession,
    source: Source,
    *,
    dormant_days: int = sales.DORMANT_DAYS,
    gap_factor: float = 3.0,
    min_idle_days: int = 30,
    min_purchase_days: int = 5,
    return_days: int = 90,
) -> DataFrame:
    """Backtest both dormancy rules on every past Monday and count the flagged customers who purchased again.

    A rule flags a customer on consecutive Mondays in the gap after a purchase, so the counts are running sums of
    deltas at the interval boundaries. This avoids a cross join of customers and Mondays.
    """
    if min(dormant_days, min_idle_days) < 7:
        raise ValueError("A weekly replay needs rules that wait at least a week.")
    star = Star.open(spark, source)
    orders = sales.delivered_orders(star)
    first_day, last_day = (
        lit(day).cast("date")
        for day in orders.agg(F.min("fecha"), F.max("fecha")).first()
    )

    def ceil_to_monday(day: Column) -> Column:
        return next_day(day - 1, "Monday")

    customer_window = Window.partitionBy("cliente_id").orderBy("fecha")
    order_date = col("fecha")
    purchase_days = row_number().over(customer_window)
    usual_gap = ratio(
        datediff(order_date, F.min(order_date).over(customer_window)), purchase_days - 1
    )
    customer_threshold = greatest(
        floor(usual_gap * to_exact_decimal(gap_factor)).cast("int"), lit(min_idle_days)
    )
    thresholds = {
        "fixed": lit(dormant_days),
        "rhythm": when(purchase_days >= min_purchase_days, customer_threshold),
    }
    dormant_intervals = (
        orders.select("cliente_id", "fecha")
        .distinct()
        .join(star.customers, "cliente_id", "left_semi")
        .withColumns({**thresholds, "next_day": lead(order_date).over(customer_window)})
        .unpivot(["fecha", "next_day"], list(thresholds), "rule", "idle_limit")
        .withColumns(
            {
                "opens": ceil_to_monday(order_date + col("idle_limit") + 1),
                "closes": ceil_to_monday(col("next_day")),
            }
        )
        .filter("opens IS NOT NULL AND (opens < closes) IS NOT FALSE")
        .withColumn(
            "nears", greatest("opens", ceil_to_monday(col("next_day") - return_days))
        )
    )
    deltas = dormant_intervals.selectExpr(
        "rule",
        "stack(3, opens, 1, 1, 0, nears, 0, 0, int(closes IS NOT NULL), closes, -1, 0, -1)"
        " AS (run_date, flagged, newly_flagged, came_back)",
    )
    date_spine = spark.range(1).select(
        explode(sequence(first_day, last_day)).alias("run_date")
    )
    mondays = date_spine.filter("weekday(run_date) = 0")
    running_window = Window.partitionBy("rule").orderBy("run_date")
    return (
        mondays.withColumn("rule", explode(lit(list(thresholds))))
        .join(
            deltas.groupBy("run_date", "rule").agg(*sums(*deltas.columns[2:])),
            ["run_date", "rule"],
            "left",
        )
        .fillna(0)
        .withColumns(
            {
                name: F.sum(name).over(running_window)
                for name in ("flagged", "came_back")
            }
        )
        .withColumn(
            "came_back",
            when(col("run_date") + return_days <= last_day, col("came_back")),
        )
    )


def _category_bits(star: Star) -> DataFrame:
    """Assign each ``category`` a bitmask ``word`` and ``bit``. Bit 0 of word 0 is reserved for the null category."""
    numbered = rank_rows(
        star.products.selectExpr("categoria AS category").distinct(), ["category"]
    )
    return checkpoint(
        numbered.selectExpr(
            "category", "IF(category IS NULL, 0, place) AS number"
        ).selectExpr(
            "category",
            f"number DIV {_WORD_BITS} AS word",
            f"shiftleft(1L, int(number % {_WORD_BITS})) AS bit",
        )
    )


def _delivered_line_metrics(star: Star) -> DataFrame:
    """Aggregate delivered lines per ``cliente_id`` and, separately, per ``producto_id`` in a single pass.

    ``margin`` and ``last_sale`` cover sales only. ``priced_margin`` excludes lines without a price, which are
    loading errors.
    """
    is_sale = col("known_seller") & col("known_product")
    margin = col("margin_cents")
    return (
        sales.delivered_lines(star)
        .groupingSets([["cliente_id"], ["producto_id"]], "cliente_id", "producto_id")
        .agg(
            sum_cents(when(is_sale, margin)).alias("margin"),
            F.max(when(is_sale, col("fecha"))).alias("last_sale"),
            sum_cents(when(col("price_cents") > 0, margin)).alias("priced_margin"),
            sum_cents(expr("cantidad * price_cents - net_cents")).alias("given_away"),
            count("*").alias("lines"),
            *sums("discount_mils"),
        )
    )
