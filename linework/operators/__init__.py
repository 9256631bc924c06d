"""DataFrame-to-DataFrame operators for text, graphs and matrices."""
