"""DataFrame operators of the catalog, crawl, extraction and buying jobs."""
