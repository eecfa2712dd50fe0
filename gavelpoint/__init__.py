"""Product auctions and store-location analytics for a retailer, built on PySpark."""

__version__ = "0.1.0"
