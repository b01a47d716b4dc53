"""Models trained on the shop's own tables on every run."""
