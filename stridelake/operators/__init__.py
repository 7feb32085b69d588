"""DataFrame-to-DataFrame building blocks; none of them collects or caches."""
