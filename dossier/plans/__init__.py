"""Plan-shaping helpers: global numbering, checkpoints and size-checked broadcasts."""
