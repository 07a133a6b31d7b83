"""Run a corpus job from the command line: ``python -m rainfare.llm JOB --data-dir TABLES``."""

from rainfare import llm
from rainfare.cli import main
from rainfare.jobs import discover_jobs

if __name__ == "__main__":
    main(
        jobs={
            job.__name__: job
            for job in discover_jobs(llm)
            if job.__module__ == "rainfare.llm.jobs"
        }
    )
