"""DataFrame-to-DataFrame operators of the Bronze -> Silver -> Gold pipeline."""
