"""Structured Streaming jobs over landing directories.

Each entry point processes the files that arrived since its last run and returns its result table.
Checkpoints are stored in ``output_dir``. Results are unaffected by micro-batch boundaries,
arrival order or duplicate rows.
"""
