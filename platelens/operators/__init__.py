"""DataFrame -> DataFrame operators: vocabulary, tagging, cleaning, grouping, pages, enrichment."""
