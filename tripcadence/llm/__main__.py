"""Run a corpus query and write its result: `python -m tripcadence.llm QUERY --input ... --output ...`."""

import sys

from tripcadence.cli import main
from tripcadence.llm import queries

COMMANDS = (
    queries.quality_verdicts,
    queries.duplicate_classes,
    queries.similar_vectors,
    queries.packed_pieces,
    queries.predicted_languages,
    queries.model_scores,
    queries.shard_places,
    queries.best_segmentations,
    queries.toxicity_scores,
    queries.removed_repeats,
)

if __name__ == "__main__":
    sys.exit(main(jobs={query.__name__: query for query in COMMANDS}))
