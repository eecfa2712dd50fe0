"""Listing, bidding, closing and auditing of product auctions."""
