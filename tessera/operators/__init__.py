"""DataFrame-to-DataFrame operators: picking rows, ranking, nesting, row changes, checks, summaries, layout."""
