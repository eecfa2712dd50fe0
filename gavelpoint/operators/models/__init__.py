"""Predictive models trained on auctions, bids and orders, each with a holdout evaluation."""
