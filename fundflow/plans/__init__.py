"""Jobs that compose operators: per-query runners, stages that write outputs, and merges."""
