"""Command-line interface for corpus queries: `python -m tillbook.llm <query> <input folder> [options]`."""

import sys

from tillbook.cli import main
from tillbook.llm import queries

COMMANDS = (
    queries.token_counts,
    queries.substring_dedup,
    queries.language_id,
    queries.best_fit_packing,
    queries.benchmark_decontamination,
    queries.line_dedup,
    queries.embedding_near_dedup,
    queries.ngram_jaccard_join,
    queries.url_filters,
)

if __name__ == "__main__":
    sys.exit(main(queries={command.__name__: command for command in COMMANDS}))
