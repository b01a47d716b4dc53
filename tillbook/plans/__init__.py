"""Query plan helpers that keep work evenly distributed when keys are skewed."""
