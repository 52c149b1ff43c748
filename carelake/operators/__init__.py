"""DataFrame-to-DataFrame building blocks: cleaning, dimension joins, ranking."""
