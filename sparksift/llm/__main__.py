"""The command line: `python -m sparksift.llm JOB DATA_DIR` runs one of the corpus jobs."""

from sparksift.cli import get_module_jobs, main
from sparksift.llm import jobs

if __name__ == "__main__":
    main(ready=get_module_jobs(jobs))
