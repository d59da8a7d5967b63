"""Models trained on data from the stores. Each model saves its artifacts to the given folder."""
