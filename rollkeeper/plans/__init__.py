"""Named jobs over a register data folder, and the change-history store."""
