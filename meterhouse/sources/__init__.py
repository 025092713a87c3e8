"""Storage I/O for source files, scratch space and warehouse tables."""
