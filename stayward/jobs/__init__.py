"""End-to-end batch jobs. Each writes to fixed paths under an output directory, and a rerun overwrites them."""
