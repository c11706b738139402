"""CLI entry point for `python -m treelab` and `spark-submit`."""

from treelab.cli import main

if __name__ == "__main__":
    main()
