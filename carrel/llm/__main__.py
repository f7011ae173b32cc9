"""``python -m carrel.llm JOB INPUT`` runs a corpus job."""

from carrel.cli import main
from carrel.jobs import discover_jobs
from carrel.llm import jobs

main(jobs=discover_jobs(jobs))
