"""Jobs that write: catalog refresh, extraction runs, classification runs, reports and ledger entries.

Each job reads raw tables through a :class:`shelfscan.sources.TableStore`, appends
log rows as replay-safe batches and publishes derived tables atomically.
"""
