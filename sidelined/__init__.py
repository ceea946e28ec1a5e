"""A football injury and performance warehouse on PySpark.

Combines two sources with no common join key: a statistics *site* (crawled pages and their injury
records) and a fantasy *game* (match records and prices). The library extracts and cleans the site data,
matches it to the game data by name, scores each player's injury risk and publishes a star schema.
"""

__version__ = "0.1.0"
