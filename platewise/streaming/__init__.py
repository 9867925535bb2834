"""Incremental jobs. Each processes all new data since its checkpoint, writes the result and stops."""
