"""General-purpose DataFrame operators that Spark lacks, all robust to heavily skewed keys."""
