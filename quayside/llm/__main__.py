"""Run a corpus job from the command line: ``python -m quayside.llm JOB DATA_DIR [options]``."""

from collections.abc import Sequence

from quayside import cli
from quayside.llm import jobs


def main(argv: Sequence[str] | None = None) -> None:
    """Run a job from :mod:`quayside.llm.jobs`, exposing its keyword parameters as CLI options."""
    cli.main(argv, cli.discover_jobs(jobs), "quayside.llm")


if __name__ == "__main__":
    main()
