"""DataFrame-to-DataFrame building blocks for bars, rules and run logs."""
