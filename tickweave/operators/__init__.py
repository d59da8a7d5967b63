"""General-purpose operators that Spark lacks, or only implements by shuffling all rows of a key to one task."""
