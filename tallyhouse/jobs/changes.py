"""Change log of feed updates to a stored model, used to refresh derived tables incrementally.

Each entry identifies an order and a customer it belonged to before or after the change. Entries carry the sequence
number of the write that added them, and each derived table records the last number it processed. Feeds write the
log before committing a table, so a failure in between can leave extra entries but never miss a change.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tallyhouse.sources.schema import SELLERS
from tallyhouse.sources.star import Star
from tallyhouse.sources.tables import Partitioning, StoredTable

_LOG_TABLE = "change_log"


def log_changes(affected_ids: DataFrame, target: str) -> None:
    """Append the ``pedido_id`` and ``cliente_id`` of ``affected_ids`` to the change log under ``target``."""
    log = StoredTable(affected_ids.sparkSession, target, _LOG_TABLE)
    seq_num = log.notes.get("last_change", 0) + 1
    entries = affected_ids.select(
        "pedido_id", "cliente_id", lit(seq_num).cast("bigint").alias("change")
    )
    if log.exists:
        log.append(entries, last_change=seq_num)
    else:
        log.replace(
            entries, partitioning=Partitioning("change", id_bits=0), last_change=seq_num
        )


def last_change(star: Star) -> int:
    """Return the latest change's sequence number, or 0 if none is logged or ``star`` is not a stored model."""
    log = star.stored_table(_LOG_TABLE)
    return log.notes.get("last_change", 0) if log else 0


def get_model_state(model: Star) -> dict:
    """Identify a stored model's full load and latest change. Full loads replace rows without logging them."""
    return {
        "load": model.stored_table(SELLERS.name).folders,
        "change": last_change(model),
    }


def read_changes_after(star: Star, seq_num: int) -> DataFrame:
    """Return the ``pedido_id`` and ``cliente_id`` of log entries after ``seq_num``, without deduplicating."""
    if last_change(star) <= seq_num:
        return star.orders.select("pedido_id", "cliente_id").limit(0)
    return (
        star.stored_table(_LOG_TABLE)
        .read_between("change", seq_num + 1, last_change(star))
        .drop("change")
    )
