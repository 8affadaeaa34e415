"""Run one corpus job over a folder of tables, and write its result as Parquet."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence

from carryover.llm import queries
from carryover.runtime import build_session
from carryover.scratch import discarding_intermediates

JOBS = (
    queries.embedding_neighbours,
    queries.toxicity_scores,
    queries.document_licenses,
    queries.documents_without_boilerplate,
    queries.embedding_duplicates,
    queries.packed_documents,
    queries.capture_verdicts,
    queries.sharded_documents,
    queries.sampled_segmentations,
    queries.simhash_duplicates,
    queries.document_quality,
    queries.lines_failing_quality,
    queries.document_manifest,
    queries.excerpt_proofs,
    queries.verified_documents,
    queries.changed_documents,
    queries.spelling_variants,
)

# Maps each supported job parameter to (CLI flag, required, help text).
_OPTIONS = {
    "data_dir": ("--data", True, "the folder of input tables"),
    "output_dir": (
        "--output",
        True,
        "write the shards or the manifest to this new folder",
    ),
    "manifest_dir": ("--manifest", True, "the folder of a written manifest"),
    "tokenizer_dir": (
        "--tokenizers",
        False,
        "the folder of vocabularies, or else TOKENIZER_DIR",
    ),
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="python -m carryover.llm", description=__doc__
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job in JOBS:
        doc = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            job.__name__, help=doc.splitlines()[0], description=doc
        )
        subparser.set_defaults(job=job)
        for name, (flag, required, help_text) in _OPTIONS.items():
            if name in inspect.signature(job).parameters:
                subparser.add_argument(
                    flag, dest=name, required=required, help=help_text
                )
        subparser.add_argument(
            "--save", required=True, help="write the result to this new folder"
        )
    return parser


@discarding_intermediates()
def main(argv: Sequence[str] | None = None) -> None:
    """Run the job selected on the command line. Never writes to an existing directory."""
    options = vars(_build_parser().parse_args(argv))
    job = options.pop("job")
    save_dir = options.pop("save")
    job(build_session(), **options).write.parquet(save_dir)


if __name__ == "__main__":
    main()
