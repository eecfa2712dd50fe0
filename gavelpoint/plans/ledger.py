"""Auction tables in an output folder, with tracking of processed requests.

All auction jobs can share one output folder. Each starts from the tables in that folder, or from
the input tables on the first run, and records every request's outcome in ``request_outcome`` in the
same commit as its changes. Processing is idempotent: a request with an outcome is never reapplied.
"""

from collections.abc import Collection, Mapping
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, lit, timestamp_micros, unix_micros, when

from gavelpoint.operators.auctions.catalogue import get_auction_products
from gavelpoint.operators.auctions.replay import (
    COMMAND_KINDS,
    Book,
    Calls,
    ReplayResult,
    resolve_status_requests,
    replay,
)
from gavelpoint.operators.auctions.requests import filter_by_kind, request_order
from gavelpoint.operators.auctions.rules import (
    BidRules,
    Stored,
    Threshold,
    error_code,
    resolve_threshold,
)
from gavelpoint.operators.relational import union_all
from gavelpoint.session import checkpoint, run_concurrently
from gavelpoint.sources.output import Append, Change, OutputFolder, Replace, Upsert
from gavelpoint.sources.schemas import AUCTION_COLUMNS, REQUEST_OUTCOME
from gavelpoint.sources.tables import read_table

OUTCOMES = "request_outcome"
# These sort keys let lookups by product, customer or recent request time skip most files.
STORAGE_ORDER = {
    "auction": ("auction_status", "product_id", "auction_id"),
    "bid": ("customer_id", "bid_date", "bid_id"),
    OUTCOMES: ("request_ts", "request_id"),
}


class Ledger(OutputFolder):
    """An output folder that holds ``auction``, ``bid`` and ``request_outcome``."""

    def log(self, path: str | None = None) -> DataFrame:
        """Read the request log at ``path``, defaulting to the ``auction_request`` table."""
        return (
            read_table(self.spark, "auction_request", path)
            if path
            else self["auction_request"]
        )

    def rules(
        self, threshold: Threshold | Stored | None, close_at_cap: bool = True
    ) -> BidRules:
        """Build the bid rules from the given or stored threshold."""
        return BidRules(resolve_threshold(self, threshold), close_at_cap)

    def undecided(self, requests: DataFrame, *kinds: str) -> DataFrame:
        """Return requests of the given kinds that have no outcome yet, including late arrivals.

        Duplicates of a request share its timestamp, so only outcomes within the requests' time
        range are read.
        """
        requests = filter_by_kind(requests, *kinds).drop("client_note")
        request_ts = col("request_ts")
        if OUTCOMES not in self:
            return requests
        bounds = requests.agg(
            unix_micros(F.min(request_ts)), unix_micros(F.max(request_ts))
        ).first()
        min_ts, max_ts = (
            timestamp_micros(lit(micros).cast("long")) for micros in bounds
        )
        processed = self[OUTCOMES].filter(request_ts.between(min_ts, max_ts))
        return checkpoint(
            requests.join(processed.select("request_id"), "request_id", "left_anti")
        )

    def outcomes(self, *kinds: str) -> DataFrame:
        """Return the recorded outcomes for requests of the given kinds."""
        return filter_by_kind(self[OUTCOMES], *kinds)

    def replay(
        self,
        requests: DataFrame,
        kinds: Collection[str],
        rules: BidRules,
        expire_until: int | None = None,
    ) -> ReplayResult:
        """Replay the requests against the current state without committing the result."""
        products = get_auction_products(self)
        return replay(
            *self._prepared(requests, kinds, products), products, rules, expire_until
        )

    def look_up(
        self, requests: DataFrame, threshold: Threshold | Stored | None
    ) -> DataFrame:
        """Resolve the status requests in ``requests`` that follow the last applied command."""
        sort_key = array(*request_order())
        last_applied_key = (
            OUTCOMES in self
            and self.outcomes(*COMMAND_KINDS).agg(F.max(sort_key)).first()[0]
        )
        if last_applied_key:
            requests = requests.filter(
                (col("kind") != "status") | (sort_key > lit(last_applied_key))
            )
        products = get_auction_products(self)
        prepared_requests, book = self._prepared(
            requests, (*COMMAND_KINDS, "status"), products
        )
        return resolve_status_requests(
            prepared_requests, book, self["bid"], products, self.rules(threshold)
        )

    def commit_batch(
        self,
        result: ReplayResult,
        changes: Mapping[str, Change],
        progress: Mapping[str, object],
    ) -> None:
        """Commit ``changes`` together with a snapshot of the auction book after ``result``.

        The snapshot lets the next batch avoid scanning the history.
        """
        snapshot = {
            "open_auction": Replace(result.open_auctions),
            "last_id": Replace(result.last_ids),
        }
        self.commit(
            {**changes, **snapshot}, {**progress, "book_version": self.version + 1}
        )

    def compact(self) -> list[str]:
        """Rewrite the tables that grow with each batch in ``STORAGE_ORDER``; return their names."""
        changes = {
            name: Replace(self[name].orderBy(*sort_columns))
            for name, sort_columns in STORAGE_ORDER.items()
            if name in self
        }
        self.commit(
            changes, {"book_version": self.version + 1} if self._has_book() else {}
        )
        return list(changes)

    def _prepared(
        self, requests: DataFrame, kinds: Collection[str], products: DataFrame
    ) -> list[Calls | Book]:
        prepare_requests = partial(
            Calls.of, requests, kinds, products, self["sales_customer"]
        )
        return run_concurrently(self.spark, prepare_requests, self._book)

    def _has_book(self) -> bool:
        """Return whether an auction book snapshot exists and no other job has committed since."""
        return self.progress.get("book_version") == self.version

    def _book(self) -> Book:
        if self._has_book():
            return Book(self["open_auction"], *self["last_id"].first())
        return Book.of(self["auction"], self["bid"])


def build_outcome_change(
    outcomes: DataFrame, **extra_columns: Column | str
) -> dict[str, Change]:
    """Build the change that appends ``outcomes`` with ``extra_columns``; unset columns are null."""
    enriched = outcomes.withColumns(
        {name: lit(value) for name, value in extra_columns.items()}
    )
    with_error_code = enriched.withColumn(
        "error_code", when(col("kind") == "bid", error_code())
    )
    return {OUTCOMES: Append(with_error_code.to(REQUEST_OUTCOME))}


def build_replay_changes(
    result: ReplayResult, *extra_outcomes: DataFrame
) -> dict[str, Change]:
    """Build the changes that append a replay's outcomes and bids and upsert changed auctions."""
    return build_outcome_change(union_all([result.outcomes, *extra_outcomes])) | {
        "bid": Append(result.new_bids),
        "auction": Upsert(
            result.changed_auctions.select(AUCTION_COLUMNS), ["auction_id"]
        ),
    }
