"""Command-line interface with one command per job, for interactive and scheduled use."""
