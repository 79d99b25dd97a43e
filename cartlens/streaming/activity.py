"""Large live tables, where each micro-batch writes only its changed rows.

No watermarks are used: the log has no time of day, and late rows are always counted.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlens import schemas
from cartlens.analytics.features import pair_actions
from cartlens.functions.days import format_day, is_valid_day, with_valid_day
from cartlens.functions.predicates import is_action, all_not_null
from cartlens.ingest.activity_store import PairActivityStore
from cartlens.ingest.log_store import LogStore
from cartlens.operators.joins import lookup_join
from cartlens.schemas import CART, PAIR, PURCHASE
from cartlens.sources.versioned import KeyedTable
from cartlens.streaming.live_table import LiveTable, computed_once

_DAILY_COUNTS = {
    "n_clicks": schemas.CLICK,
    "n_carts": schemas.CART,
    "n_purchases": schemas.PURCHASE,
    "n_favourites": schemas.FAVOURITE,
}


def live_log(lines_df: DataFrame, output_path: str) -> LiveTable:
    """Ingest raw lines into the typed log, partitioned by day, and its quarantine table."""
    store = LogStore(lines_df.sparkSession, output_path)
    return LiveTable(store, lines_df, "append", store.add_lines)


def live_daily_merchant_activity(log_df: DataFrame, output_path: str) -> LiveTable:
    """Maintain daily action counts per merchant. Late rows update the day they occurred on."""
    keys = ["seller_id", "time_stamp"]
    is_valid_action = all_not_null("seller_id") & is_action(*_DAILY_COUNTS.values())
    counts_df = (
        log_df.filter(is_valid_action & is_valid_day(F.col("time_stamp")))
        .groupBy(*keys)
        .agg(
            *(
                F.count_if(is_action(code)).alias(name)
                for name, code in _DAILY_COUNTS.items()
            )
        )
    )
    table = KeyedTable(log_df.sparkSession, output_path, counts_df.schema, keys)
    return LiveTable(table, counts_df, "update", table.upsert)


def live_open_carts(log_df: DataFrame, output_path: str) -> LiveTable:
    """Track items that users added to their cart and have not purchased on or after that day.

    The streaming state holds the latest cart day and purchase day per user and item, so the result
    depends on event dates rather than arrival order.
    """
    keys = ["user_id", "item_id"]
    latest_day_aggs = (
        format_day(F.max(F.when(is_action(code), F.col("day")))).alias(name)
        for name, code in (("cart_day", CART), ("last_purchase_day", PURCHASE))
    )
    carts_df = (
        with_valid_day(log_df.filter(all_not_null(*keys) & is_action(CART, PURCHASE)))
        .groupBy(*keys)
        .agg(*latest_day_aggs)
        .filter(all_not_null("cart_day"))
    )
    table = KeyedTable(log_df.sparkSession, output_path, carts_df.schema, keys)

    def write_batch(changes_df: DataFrame, batch: str) -> None:
        table.upsert(
            changes_df, batch, remove_if=F.col("last_purchase_day") >= F.col("cart_day")
        )

    return LiveTable(table, carts_df, "update", write_batch)


def live_pair_activity(
    log_df: DataFrame, pairs_df: DataFrame, output_path: str
) -> LiveTable:
    """Maintain the eight activity features for ``pairs_df`` in the store that batch merges use."""
    table = PairActivityStore(log_df.sparkSession, output_path)
    tracked_pairs_df = pairs_df.select(*PAIR).distinct()

    def write_batch(actions_df: DataFrame, batch: str) -> None:
        with computed_once(
            lookup_join(actions_df, tracked_pairs_df, PAIR, "left_semi")
        ) as matched_df:
            table.merge(matched_df, batch)

    return LiveTable(
        table, pair_actions(log_df).drop("brand_id"), "append", write_batch
    )
