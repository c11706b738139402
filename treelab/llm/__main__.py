"""Run a corpus job: `python -m treelab.llm JOB --data-dir DIR --save-to PATH`."""

from treelab.cli import all_jobs, main
from treelab.llm import jobs

if __name__ == "__main__":
    main(jobs=all_jobs([jobs]))
