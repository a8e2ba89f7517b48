"""Secret detection using fixed patterns and probabilistic automata learned from labelled data."""
