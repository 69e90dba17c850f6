"""Run a corpus job from the command line: `python -m paceline.llm JOB DATA_DIR [--out DIR]`."""

from paceline.cli import discover_jobs, main
from paceline.llm import jobs

if __name__ == "__main__":
    main(known=discover_jobs(jobs))
