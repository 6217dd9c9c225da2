"""DataFrame-to-DataFrame operators: cleaning, dedup, loading, reports and analyses."""
