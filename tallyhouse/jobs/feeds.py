"""Apply the order system's change data capture (CDC) messages to the model.

Messages can be late, duplicated or out of order, so results do not depend on arrival order: invalid messages are
quarantined, and the latest valid message per key is applied. Each job writes the merged table and the feed under the
target, and logs the orders and customers it changed. The feed's ``quarantined()`` rows identify the violated rule.
If the source is the model stored at the target, only partitions with changed rows are rewritten. Any other source
is left unmodified.

Replaying a message changes no files. A late message can only be superseded by a newer one that is still in the feed,
so message retention must cover the maximum lateness.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    explode,
    inline,
    isnull,
    length,
    struct,
    when,
    zeroifnull,
)

from tallyhouse.functions.money import round_metric
from tallyhouse.jobs.changes import read_changes_after, last_change, log_changes
from tallyhouse.operators.amounts import AMOUNT_EXPRESSIONS, amount_rules, with_amounts
from tallyhouse.operators.bitmaps import ChangedKeys, PackedKeys
from tallyhouse.operators.constraints import Parents, validate_rows, fill_defaults
from tallyhouse.operators.patterns import latest_per_key, union_by_name
from tallyhouse.operators.spines import day_spine
from tallyhouse.runtime import (
    broadcast_if_small,
    checkpoint,
    run_concurrently,
    target_folder,
)
from tallyhouse.sources import schema
from tallyhouse.sources.schema import OUTCOME, FeedSpec, Period, TableSpec
from tallyhouse.sources.star import Source, Star
from tallyhouse.sources.tables import StoredTable

_LINE_COLUMNS = [*schema.LINES.columns, *AMOUNT_EXPRESSIONS]
_ROW_CHANGED = "NOT old <=> new"


def customer_feed_upsert(
    spark: SparkSession, source: Source, *, target: str | None = None
) -> DataFrame:
    """Upsert the customer feed into the customer dimension and return the full merged table."""
    star = Star.open(spark, source)
    target = target_folder(spark, target)
    feed = schema.CUSTOMER_FEED
    latest_messages = _get_latest_messages(ingest_customer_messages(star, target), feed)
    changes = _build_changes(
        latest_messages, star.customers.select(*feed.target.columns), feed
    )
    affected_ids = changes.filter(_ROW_CHANGED).selectExpr(
        "CAST(NULL AS bigint) AS pedido_id", "cliente_id"
    )
    return _with_outcomes(
        _merge_changes(star, target, feed.target, changes, affected_ids), changes, feed
    )


def order_feed_merge(
    spark: SparkSession,
    source: Source,
    *,
    target: str | None = None,
    period: Period = schema.CALENDAR_PERIOD,
    with_lines: bool = True,
) -> DataFrame:
    """Merge order inserts, updates and deletes, and return the full merged table.

    Also writes the line table, cascading order deletes to it. If ``line_feed_upsert`` runs next on the same stored
    model, disable ``with_lines``: that job then deletes those lines, so the table is rewritten only once.
    """
    star, target, feed = (
        Star.open(spark, source),
        target_folder(spark, target),
        schema.ORDER_FEED,
    )
    parents = {
        schema.CALENDAR_TABLE: day_spine(spark, *period),
        schema.CUSTOMERS.name: star.customers,
        schema.SELLERS.name: star.sellers,
    }
    latest_messages = _get_latest_messages(
        _ingest_messages(star.table(feed.name), feed, target, parents), feed
    )

    def write_orders() -> DataFrame:
        changes = _build_changes(
            latest_messages, star.orders.select(*feed.target.columns), feed
        )
        customer_ids = explode(
            array_compact(array("old.cliente_id", "new.cliente_id"))
        ).alias("cliente_id")
        affected_ids = changes.filter(_ROW_CHANGED).select("pedido_id", customer_ids)
        return _with_outcomes(
            _merge_changes(star, target, feed.target, changes, affected_ids),
            changes,
            feed,
        )

    def write_lines() -> None:
        deleted_orders = latest_messages.filter(feed.is_deletion()).select("pedido_id")
        keys = ChangedKeys(deleted_orders, "pedido_id", deleted_orders.count())
        orphaned_lines = keys.matching(_read_candidate_lines(star, deleted_orders))
        _replace_rows(
            star, target, schema.LINES, keys, orphaned_lines.limit(0), orphaned_lines
        )

    return (
        run_concurrently(spark, write_orders, write_lines)[0]
        if with_lines
        else write_orders()
    )


def line_feed_upsert(
    spark: SparkSession,
    source: Source,
    *,
    target: str | None = None,
    announced_orders: bool = True,
) -> DataFrame:
    """Upsert order lines and return the changed lines with the change in their net amount.

    A line may arrive before its order is merged. With ``announced_orders``, an order that appears only in the order
    feed passes the foreign key check; otherwise the line is quarantined. Changed lines are also stored as
    ``line_changes``. For a stored model, the same rewrite removes orphaned lines of orders deleted by the order feed.
    """
    star = Star.open(spark, source)
    target = target_folder(spark, target)
    feed = schema.LINE_FEED
    messages = with_amounts(fill_defaults(star.table(feed.name), feed.target))
    order_ids = star.orders.select("pedido_id")
    if announced_orders:
        order_ids = order_ids.union(
            star.table(schema.ORDER_FEED.name).select("pedido_id")
        )
    parents = {
        schema.PRODUCTS.name: star.products,
        schema.ORDERS.name: PackedKeys(order_ids, "pedido_id"),
    }
    latest_messages = _get_latest_messages(
        _ingest_messages(messages, feed, target, parents, amount_rules()), feed
    )

    changes = _build_changes(
        latest_messages,
        _conform_columns(_read_candidate_lines(star, latest_messages), _LINE_COLUMNS),
        feed,
    )
    net_change = round_metric(
        col("new.importe_neto") - zeroifnull("old.importe_neto"), 2
    ).alias("net_change")
    report = StoredTable(spark, target, "line_changes").replace(
        changes.select("new.*", _outcome_column(), net_change)
    )
    affected_orders = ChangedKeys(
        changes.filter(_ROW_CHANGED).select("pedido_id").distinct(), "pedido_id"
    ).matching(star.orders)
    _merge_changes(
        star,
        target,
        feed.target,
        _add_cascade_deletes(changes, star),
        affected_orders,
        through_change=last_change(star),
    )
    return report.read()


def ingest_customer_messages(star: Star, target: str) -> DataFrame:
    """Store the customer feed, quarantine invalid messages, and return the valid ones with normalized codes."""
    feed = schema.CUSTOMER_FEED
    return _ingest_messages(
        fill_defaults(star.table(feed.name), feed.target), feed, target
    )


def _ingest_messages(
    messages: DataFrame,
    feed: FeedSpec,
    target: str,
    parents: Parents | None = None,
    extra_rules: Mapping[str, Column] | None = None,
) -> DataFrame:
    length_rules = {
        f"{column} is too long": length(column) > max_len
        for column, max_len in feed.max_lengths.items()
    }
    rules = {**length_rules, **(extra_rules or {})}
    validated = validate_rows(
        messages,
        feed.target,
        parents or {},
        extra_rules=rules,
        key_suffices=feed.is_deletion(),
    )
    return (
        StoredTable(messages.sparkSession, target, feed.name)
        .replace_checked(validated)
        .read()
    )


def _get_latest_messages(valid_messages: DataFrame, feed: FeedSpec) -> DataFrame:
    return checkpoint(
        latest_per_key(valid_messages, feed.target.key, schema.MESSAGE_ORDER)
    )


def _build_changes(
    latest_messages: DataFrame, existing_rows: DataFrame, feed: FeedSpec
) -> DataFrame:
    """Return each message's key with the full row before (``old``) and after (``new``) the change.

    ``old`` is null for inserts and ``new`` is null for deletes. With few keys, the existing table is not shuffled at
    all; otherwise only rows that may match a key are shuffled.
    """
    key = list(feed.target.key)
    row_struct = struct(*existing_rows.columns)
    old_rows = ChangedKeys(
        latest_messages.select(key), key[0], latest_messages.count()
    ).matching(existing_rows)
    new_rows = latest_messages.select(
        *key, when(~feed.is_deletion(), row_struct).alias("new")
    )
    return checkpoint(
        new_rows.join(old_rows.select(*key, row_struct.alias("old")), key, "left")
    )


def _add_cascade_deletes(changes: DataFrame, star: Star) -> DataFrame:
    """Extend ``changes`` with a delete for each line whose order was deleted since the last line merge.

    Candidate orders come from the change log, so they are found even if a run fails and their messages are removed
    from the feed.
    """
    table = star.stored_table(schema.LINES.name)
    if not table or (
        last_processed := table.notes.get("through_change", 0)
    ) >= last_change(star):
        return changes
    logged_orders = (
        read_changes_after(star, last_processed).select("pedido_id").dropna()
    )
    deleted_orders = checkpoint(
        logged_orders.join(star.orders, "pedido_id", "left_anti")
    )
    orphaned_lines = ChangedKeys(deleted_orders, "pedido_id").matching(
        _read_candidate_lines(star, deleted_orders)
    )
    deletes = _conform_columns(orphaned_lines, _LINE_COLUMNS).select(
        *schema.LINES.key, struct(*_LINE_COLUMNS).alias("old")
    )
    return union_by_name([changes, checkpoint(deletes)])


def _read_candidate_lines(star: Star, orders: DataFrame) -> DataFrame:
    """Read a superset of the lines of ``orders``, pruning partitions by order id range for a stored model."""
    table = star.stored_table(schema.LINES.name)
    return table.read(table.partitions_of(orders)) if table else star.lines


def _merge_changes(
    star: Star,
    target: str,
    spec: TableSpec,
    changes: DataFrame,
    affected_ids: DataFrame,
    **notes,
) -> StoredTable:
    """Log the orders and customers in ``affected_ids`` and merge ``changes`` into the table, skipping no-ops."""
    changes = changes.filter(_ROW_CHANGED)
    if change_count := changes.count():
        log_changes(affected_ids, target)
    keys = ChangedKeys(changes.select(*spec.key), spec.key[0], change_count)
    upserts = changes.filter("new IS NOT NULL").select("new.*")
    affected_rows = changes.select(inline(array_compact(array("old", "new"))))
    return _replace_rows(star, target, spec, keys, upserts, affected_rows, **notes)


def _replace_rows(
    star: Star,
    target: str,
    spec: TableSpec,
    keys: ChangedKeys,
    upserts: DataFrame,
    affected_rows: DataFrame,
    **notes,
) -> StoredTable:
    """Write the table, replacing rows that match ``keys`` with ``upserts``.

    ``affected_rows`` holds every added or removed row and determines which partitions to rewrite.
    """

    def apply_changes(existing_rows: DataFrame) -> DataFrame:
        return _conform_columns(
            keys.others(existing_rows), upserts.columns
        ).unionByName(upserts)

    table = StoredTable(star.spark, target, spec.name)
    source = star.stored_table(spec.name)
    in_place = source and table.exists and source.folders == table.folders
    if not in_place or set(star.table(spec.name).columns) != set(upserts.columns):
        return table.replace(
            apply_changes(star.table(spec.name)), partitioning=star.partitioning(spec)
        )
    partitions = table.partitions_of(affected_rows)
    return (
        table.rewrite(
            partitions, apply_changes(table.read(partitions)), **(table.notes | notes)
        )
        if partitions
        else table
    )


def _conform_columns(df: DataFrame, columns: list[str]) -> DataFrame:
    """Select ``columns``, first computing the line amounts if any requested column is missing."""
    return (df if set(columns) <= set(df.columns) else with_amounts(df)).select(columns)


def _with_outcomes(table: StoredTable, changes: DataFrame, feed: FeedSpec) -> DataFrame:
    key = list(feed.target.key)
    outcomes = broadcast_if_small(
        changes.select(*key, _outcome_column()), changes.count()
    )
    return table.read().join(outcomes, key, "left").fillna({OUTCOME: "kept"})


def _outcome_column() -> Column:
    return when(isnull("old"), "inserted").otherwise("updated").alias(OUTCOME)
