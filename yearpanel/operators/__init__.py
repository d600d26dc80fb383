"""DataFrame-to-DataFrame operators on raw rows, typed rows, panels and curves."""
