"""Data sources and sinks: input directories, raw files, the upload queue and the warehouse."""
