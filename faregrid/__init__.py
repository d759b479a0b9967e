"""faregrid: Spark jobs over nested hotel-search logs.

Searches are stored one row per logged search, with a nested result that lists hotels, each
hotel's advertisers and each advertiser's deals. The library loads delimited text into a table
partitioned by day, flattens searches into offers, finds cheapest prices, builds per-search
breakfast price lists, checks data quality, and keeps the same answers up to date from streams.
"""

__all__ = ["schema", "session"]
