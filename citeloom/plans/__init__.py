"""End-to-end jobs: over a data folder (``jobs``), the paper table,
two-stage exports and dump files read by path."""
