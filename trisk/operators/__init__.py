"""DataFrame-to-DataFrame operators for graphs, frequencies and sketches."""
