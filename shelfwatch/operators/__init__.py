"""General-purpose DataFrame operators that Spark lacks, all of which handle heavily skewed keys."""
