"""Process each product's requests in order, splitting hot products across tasks to handle skew.

Most products are processed by a single task. A product with too many requests is split into time
slices, and the initial state of each slice is computed first:

1. Slices run speculatively in parallel from estimated states, and each is reduced to one summary.
2. A sequential scan of a product's summaries confirms or refines the estimates. Slices that remain
   unresolved are rerun.
3. Once every initial state is resolved, all slices are processed in parallel.

Regardless of the input, no task receives more than one slice's worth of a product's requests. Each
iteration resolves at least the first unresolved slice, and usually every slice up to the end of an
auction; see ``chaining``.
"""

from collections import defaultdict
from collections.abc import Callable, Sequence
from functools import partial

from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from gavelpoint.functions.money import MONEY, TICKS_PER_UNIT
from gavelpoint.operators.auctions import chaining, desk
from gavelpoint.operators.auctions.rules import BidRules
from gavelpoint.operators.ordered import Slicing
from gavelpoint.operators.relational import (
    broadcast_if_small,
    create_small_df,
    union_all,
)
from gavelpoint.session import checkpoint, checkpoint_all

cloudpickle.register_pickle_by_value(desk)
cloudpickle.register_pickle_by_value(chaining)

# A product's lookahead is at least this factor times the slices resolved in the last iteration.
_LOOKAHEAD = 4
_SLICE_KEY = ["product_id", "slice"]
_ORDER_COLUMNS = ["time", "request_id", "step", "auction_id"]
_ENTRY_TYPES = {
    name: MONEY.simpleString() if name in desk.MONEY_FIELDS else "long"
    for name in desk.Entry._fields
}
_ENTRY_SCHEMA = ", ".join(map(" ".join, _ENTRY_TYPES.items()))
_SUMMARY_SCHEMA = "product_id long, slice long, rule_set long, summary string"


def process_in_order(
    entry_dfs: Sequence[DataFrame], slicing: Slicing, rules: Sequence[BidRules]
) -> DataFrame:
    """Process entries in order under each rule set. Input columns are ``desk.Entry`` fields."""
    rule_sets = [(_increment(rule_set), rule_set.close_at_cap) for rule_set in rules]
    product_id = col("product_id")
    order = [col("time"), col("request_id")]
    sliced = union_all(entry_dfs).withColumn(
        "slice", slicing.number(product_id, order).cast("long")
    )
    if slicing.cuts:
        is_hot = slicing.is_hot(product_id)
        is_state = col("step") < desk.LIST
        hot_dfs = checkpoint_all(
            sliced.filter(is_hot & is_state), sliced.filter(is_hot & ~is_state)
        )
        initial_states = _compute_initial_states(*hot_dfs, slicing, rule_sets)
        sliced = union_all([sliced.filter(~(is_hot & is_state)), initial_states])
    return _map_sorted_entries(
        sliced, desk.decide_slices, rule_sets, _ENTRY_SCHEMA
    ).drop("closes_id")


def _compute_initial_states(
    state: DataFrame, requests: DataFrame, slicing: Slicing, rule_sets: desk.RuleSets
) -> DataFrame:
    """Compute the initial state entries for every slice of the hot products.

    The lookahead shrinks when iterations resolve few slices, which limits the total work to a few
    scans of the requests.
    """
    spark = state.sparkSession
    slices = slicing.numbers()
    chain_slices = chaining.chain_slices
    summaries = create_small_df(spark, [], _SUMMARY_SCHEMA)
    frontier = {}
    lookahead = {
        product_id: 2 * len(slice_ids) for product_id, slice_ids in slices.items()
    }
    grouped_state = _fill_entry_defaults(state).groupBy("product_id")
    while True:
        cogrouped = grouped_state.cogroup(summaries.groupBy("product_id"))
        initial_states = checkpoint(
            cogrouped.applyInArrow(
                lambda left, right: chain_slices(left, right, slices, rule_sets),
                _ENTRY_SCHEMA,
            )
        )
        unresolved = _get_unresolved_slices(initial_states)
        slice_keys = []
        if not unresolved:
            return initial_states
        for product_id, slice_ids in unresolved.items():
            num_resolved, frontier[product_id] = (
                slice_ids[0] - frontier.get(product_id, slice_ids[0]),
                slice_ids[0],
            )
            lookahead[product_id] = max(
                lookahead[product_id] * 3 // 4, _LOOKAHEAD * num_resolved, 1
            )
            slice_keys += [
                (product_id, slice_id)
                for slice_id in slice_ids[: lookahead[product_id]]
            ]
        slice_keys_df = create_small_df(
            spark, slice_keys, "product_id long, slice long"
        )
        entries = union_all([requests, initial_states]).join(
            broadcast_if_small(slice_keys_df, len(slice_keys)), _SLICE_KEY
        )
        updates = checkpoint(
            _map_sorted_entries(
                entries, chaining.try_slices, rule_sets, _SUMMARY_SCHEMA
            )
        )
        summaries = checkpoint(
            summaries.join(updates, updates.columns[:3], "left_anti").union(updates)
        )


def _get_unresolved_slices(initial_states: DataFrame) -> dict[int, list[int]]:
    """Collect each product's unresolved slice ids in order. The slicing bounds the result size."""
    unresolved = defaultdict(list)
    slice_keys_df = initial_states.filter(col("step") == chaining.DOUBT).select(
        _SLICE_KEY
    )
    for product_id, slice_id in sorted(set(slice_keys_df.collect())):
        unresolved[product_id].append(slice_id)
    return unresolved


def _map_sorted_entries(
    entries: DataFrame, map_func: Callable, rule_sets: desk.RuleSets, schema: str
) -> DataFrame:
    sorted_entries = entries.repartition(*_SLICE_KEY).sortWithinPartitions(
        *_SLICE_KEY, *_ORDER_COLUMNS
    )
    return _fill_entry_defaults(sorted_entries).mapInArrow(
        partial(map_func, rule_sets=rule_sets), schema
    )


def _fill_entry_defaults(entries: DataFrame) -> DataFrame:
    """Select all ``desk.Entry`` fields, filling nulls and missing columns with their defaults."""
    existing_cols = set(entries.columns)

    def build_field_expr(name: str, default: int | None) -> str:
        value = (
            f"cast({name if name in existing_cols else 'null'} as {_ENTRY_TYPES[name]})"
        )
        return f"{value if default is None else f'coalesce({value}, {default}L)'} as {name}"

    return entries.selectExpr(
        [build_field_expr(*item) for item in desk.Entry._field_defaults.items()]
    )


def _increment(rules: BidRules) -> int | None:
    return int(rules.threshold.increment * TICKS_PER_UNIT) if rules.threshold else None
