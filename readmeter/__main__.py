"""Entry point for ``python -m readmeter`` and for ``spark-submit``."""

from readmeter.cli import main

if __name__ == "__main__":
    main()
