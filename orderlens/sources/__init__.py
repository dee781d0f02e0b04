"""Input readers, output writers and the shared workspace directory for intermediate results."""
