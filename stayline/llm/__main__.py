"""Command-line entry point for corpus reports: ``python -m stayline.llm <report> <data_dir> [options]``."""

from stayline.cli import main
from stayline.llm.queries import JOBS

if __name__ == "__main__":
    raise SystemExit(main(jobs={job.__name__: job for job in JOBS}))
