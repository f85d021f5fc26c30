"""DataFrame-to-DataFrame building blocks of the dimensional model."""
