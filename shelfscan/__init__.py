"""shelfscan: a Spark-native book-market analytics library.

Turns stored retailer pages and model answers into validated book observations,
keeps the latest record per title, builds a star-schema catalog, and computes
collection gaps, top books, discount alerts, price histories, crawl state and
buying recommendations. Every job is a DataFrame or Structured Streaming plan.
"""

__all__ = ["session", "schemas"]
