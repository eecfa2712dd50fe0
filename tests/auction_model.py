"""Sequential pure-Python reference model of the auction rules, used to verify the Spark jobs."""

from collections import defaultdict
from datetime import UTC, datetime, timedelta
from decimal import ROUND_HALF_UP, Decimal

ALL_KINDS = ("list", "bid", "reschedule", "cancel", "settle")


def round_to_second(timestamp: datetime | None) -> datetime | None:
    return timestamp and (timestamp + timedelta(milliseconds=500)).replace(
        microsecond=0
    )


def round_to_four_decimals(value: Decimal) -> Decimal:
    return value.quantize(Decimal("0.0001"), ROUND_HALF_UP)


def came_in_time(call: dict) -> bool:
    return call["received_ts"] - call["request_ts"] <= timedelta(minutes=10)


class AuctionModel:
    def __init__(
        self,
        tables: dict[str, list[dict]],
        increment: Decimal = Decimal("0.05"),
        multiplier: Decimal = Decimal(1),
        close_at_cap: bool = True,
        close_at_expiry: bool = False,
    ):
        self.increment = increment
        self.multiplier = multiplier
        self.close_at_cap = close_at_cap
        self.close_at_expiry = close_at_expiry
        self.products = {
            row["product_id"]: row
            for row in tables["product"]
            if row["list_price"] > 0
            and not row["sell_end_date"]
            and not row["discontinued_date"]
        }
        self.customers = {row["customer_id"] for row in tables["sales_customer"]}
        self.auctions = [dict(row) for row in tables["auction"]]
        self.bids = list(tables["bid"])
        self.outcomes: list[dict] = []
        used_auction_ids = (row["auction_id"] for row in self.auctions + self.bids)
        self.last_auction_id = max(used_auction_ids, default=0)
        self.last_bid_id = max((row["bid_id"] for row in self.bids), default=0)
        self.auctions_of = defaultdict(list)
        self.bids_on = defaultdict(list)
        for auction in sorted(self.auctions, key=lambda row: row["auction_id"]):
            self.auctions_of[auction["product_id"]].append(auction)
        for bid in self.bids:
            self.bids_on[bid["auction_id"]].append(bid)

    def run(
        self, requests: list[dict], kinds: tuple[str, ...] = ALL_KINDS
    ) -> "AuctionModel":
        unique_requests = {
            (row["request_ts"], row["request_id"]): row for row in requests
        }
        for _, call in sorted(unique_requests.items()):
            if call["kind"] in kinds:
                call = defaultdict(lambda: None, call)
                if self.close_at_expiry:
                    self._close_due(self._active(call), call["request_ts"])
                result = getattr(self, f"_{call['kind']}")(call)
                self.outcomes.append(
                    dict(result, request_id=call["request_id"], kind=call["kind"])
                )
        if self.close_at_expiry:
            self._close_due(self.auctions, datetime.max.replace(tzinfo=UTC))
        return self

    def top_bid(self, auction: dict) -> dict | None:
        bids = self.bids_on[auction["auction_id"]]
        return max(
            bids, key=lambda bid: (bid["bid_amount"], -bid["bid_id"]), default=None
        )

    def _active(self, call: dict) -> list[dict]:
        return [
            a
            for a in self.auctions_of[call["product_id"]]
            if a["auction_status"] == "Active"
        ]

    def _list(self, call: dict) -> dict:
        self.last_auction_id += 1
        product = self.products.get(call["product_id"])
        if not product:
            return {"outcome": "INVALID_PRODUCT"}
        if self._active(call):
            return {"outcome": "ALREADY_ACTIVE"}
        price = call["initial_bid_price"]
        if price is None:
            price = round_to_four_decimals(
                product["list_price"] * (2 if product["make_flag"] else 3) / 4
            )
        auction = {
            "auction_id": self.last_auction_id,
            "product_id": call["product_id"],
            "initial_bid_price": price,
            "expire_date": round_to_second(
                call["expire_date"] or call["request_ts"] + timedelta(7)
            ),
            "auction_status": "Active",
            "listed_date": call["request_ts"],
            "request_id": call["request_id"],
        }
        self.auctions.append(auction)
        self.auctions_of[call["product_id"]].append(auction)
        return {"outcome": "ACCEPTED", "auction_id": auction["auction_id"]}

    def _bid(self, call: dict) -> dict:
        product = self.products.get(call["product_id"])
        active_auctions = self._active(call)
        now = call["request_ts"]
        if not product:
            return {"outcome": "INVALID_PRODUCT"}
        if not active_auctions:
            return {"outcome": "NO_ACTIVE_AUCTION"}
        auction = active_auctions[-1]
        if auction["expire_date"] and auction["expire_date"] <= now:
            return {"outcome": "EXPIRED"}
        highest_bid = self.top_bid(auction)
        min_amount = (
            highest_bid["bid_amount"] if highest_bid else auction["initial_bid_price"]
        ) + self.increment
        offered_amount = (
            min_amount if call["bid_amount"] is None else call["bid_amount"]
        )
        if offered_amount < min_amount:
            return {"outcome": "TOO_LOW"}
        if call["customer_id"] not in self.customers:
            return {"outcome": "UNKNOWN_CUSTOMER"}
        cap = round_to_four_decimals(self.multiplier * product["list_price"])
        self.last_bid_id += 1
        bid = {
            "bid_id": self.last_bid_id,
            "auction_id": auction["auction_id"],
            "customer_id": call["customer_id"],
            "bid_amount": min(offered_amount, cap),
            "bid_date": now,
        }
        self.bids.append(bid)
        self.bids_on[auction["auction_id"]].append(bid)
        if self.close_at_cap and offered_amount >= cap:
            auction.update(auction_status="Sold", updated_date=now)
            auction["winning_customer_id"] = call["customer_id"]
        return {
            "outcome": "ACCEPTED",
            "auction_id": auction["auction_id"],
            "stored_amount": bid["bid_amount"],
        }

    def _status(self, call: dict) -> dict:
        active_auctions = self._active(call)
        if not active_auctions:
            return {"outcome": "NO_ACTIVE_AUCTION"}
        bids = self.bids_on[active_auctions[-1]["auction_id"]]
        return {
            "outcome": "ACCEPTED",
            "product_id": call["product_id"],
            "expire_date": active_auctions[-1]["expire_date"],
            "bid_count": len(bids),
            "highest_bid": max((bid["bid_amount"] for bid in bids), default=None),
            "last_bid_date": max((bid["bid_date"] for bid in bids), default=None),
        }

    def _reschedule(self, call: dict) -> dict:
        return self._amend(call, expire_date=round_to_second(call["expire_date"]))

    def _cancel(self, call: dict) -> dict:
        updates = {"auction_status": "Cancelled", "updated_date": call["request_ts"]}
        return self._amend(call, **updates, winning_customer_id=None)

    def _settle(self, call: dict) -> dict:
        self._close_due(self.auctions, round_to_second(call["request_ts"]))
        return {"outcome": "ACCEPTED"}

    def _amend(self, call: dict, **updates: object) -> dict:
        active_auctions = self._active(call)
        if not active_auctions:
            return {"outcome": "NO_ACTIVE_AUCTION"}
        for auction in active_auctions:
            auction.update(updates)
        return {"outcome": "ACCEPTED", "auction_id": active_auctions[-1]["auction_id"]}

    def _close_due(self, auctions: list[dict], now: datetime) -> None:
        for auction in auctions:
            expiry = auction["expire_date"]
            if auction["auction_status"] == "Active" and expiry and expiry <= now:
                highest_bid = self.top_bid(auction)
                auction["auction_status"] = "Sold" if highest_bid else "Expired"
                auction["updated_date"] = expiry if self.close_at_expiry else now
                if highest_bid:
                    auction["winning_customer_id"] = highest_bid["customer_id"]
