"""Command-line entry point for the corpus jobs: ``python -m sonolake.llm --help``."""

from sonolake import cli
from sonolake.llm import queries

JOBS = [
    queries.languages,
    queries.quality_scores,
    queries.toxicity_scores,
    queries.near_duplicates,
    queries.secret_findings,
    queries.source_mix,
    queries.packed_pieces,
    queries.archived_pages,
    queries.nearest_neighbours,
]

if __name__ == "__main__":
    cli.main(offered=JOBS)
