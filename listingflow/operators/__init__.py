"""DataFrame-to-DataFrame operators: cleaning, extraction, loading, ledger, crawl, report."""
