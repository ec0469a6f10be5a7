"""Models trained on the log. All train on aggregates, so iterations never rescan the log."""
