"""Jobs that write to a warehouse. Each is safe to rerun, including after an interruption."""
