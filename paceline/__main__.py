"""Entry point for `python -m paceline` and `spark-submit`."""

from paceline.cli import main

if __name__ == "__main__":
    main()
