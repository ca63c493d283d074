"""Column-level helpers: time codes, text validation and report formatting."""
