"""DataFrame-in, DataFrame-out building blocks of the snapshot and profile jobs."""
