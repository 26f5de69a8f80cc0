"""DataFrame-to-DataFrame operators: conform, wide build, hierarchies, planning rules, queries, quality, ranking."""
