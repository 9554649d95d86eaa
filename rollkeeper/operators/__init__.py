"""DataFrame-to-DataFrame building blocks of the register pipeline."""
